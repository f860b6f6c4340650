SELECT table_name, change_type, column_name, detected_at, changed_attributes
FROM drift_events
WHERE is_stored
QUALIFY detected_at = max(detected_at) OVER (PARTITION BY table_name)
