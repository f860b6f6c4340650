SELECT table_name, column_name, CASE
    WHEN change_type IN ('table_missing', 'column_removed') THEN change_type
    WHEN change_type = 'column_changed' AND was.data_type IS DISTINCT FROM now.data_type THEN 'type_changed'
    WHEN if(now.char_max_length = -1, 1e10, now.char_max_length) < if(was.char_max_length = -1, 1e10,
        was.char_max_length)
        OR now.numeric_precision < was.numeric_precision OR now.numeric_scale < was.numeric_scale THEN 'narrowed'
    WHEN was.is_nullable AND NOT now.is_nullable THEN 'now_required'
    WHEN change_type = 'column_added' AND NOT now.is_nullable AND now['default'] IS NULL THEN 'required_added'
END AS reason
FROM drift_events
WHERE NOT is_stored AND reason IS NOT NULL
