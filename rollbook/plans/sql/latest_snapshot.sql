SELECT table_name, snapshot_time, snapshots, usable, if(usable, count(column_name), NULL) AS column_count,
    if(usable, coalesce(string_agg(column_name, ',' ORDER BY column_name), ''), NULL) AS column_names
FROM (
    SELECT table_name, max(snapshot_time) AS snapshot_time, count(*) AS snapshots,
        arg_max(usable, snapshot_time) AS usable
    FROM snapshot_texts WHERE is_stored GROUP BY table_name
) LEFT JOIN snapshot_columns USING (table_name, snapshot_time)
GROUP BY table_name, snapshot_time, snapshots, usable
