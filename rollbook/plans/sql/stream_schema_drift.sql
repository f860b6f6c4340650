SELECT table_name, snapshots, count(*) FILTER (change_type = 'table_added') AS times_added,
    count(*) FILTER (change_type = 'column_added') AS columns_added,
    count(*) FILTER (change_type = 'column_removed') AS columns_removed,
    count(*) FILTER (change_type = 'column_changed') AS columns_changed, max(detected_at) AS last_event_at
FROM (SELECT table_name, count(*) AS snapshots FROM schema_snapshots GROUP BY table_name)
LEFT JOIN (SELECT * FROM drift_events WHERE is_stored) USING (table_name)
GROUP BY table_name, snapshots
