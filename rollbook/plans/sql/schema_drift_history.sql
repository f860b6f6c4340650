SELECT table_name, detected_at, change_type, column_name, changed_attributes FROM drift_events WHERE is_stored
