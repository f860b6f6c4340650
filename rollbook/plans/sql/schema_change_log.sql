SELECT table_name, change_type, column_name, changed_attributes, was.data_type AS before_type,
    now.data_type AS after_type
FROM drift_events
WHERE NOT is_stored
