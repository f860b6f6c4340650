-- The differences between successive snapshots. Those that end in today's catalog are not is_stored.
WITH steps AS (
    SELECT table_name, snapshot_time AS detected_at, is_stored, usable,
        lag(snapshot_time) OVER history AS before_time,
        coalesce(lag(usable) OVER history, false) AS seen,
        lead(snapshot_time) OVER history IS NULL AS is_last
    FROM snapshot_texts
    WINDOW history AS (PARTITION BY table_name ORDER BY snapshot_time)
), compared AS (
    SELECT table_name, detected_at, is_stored, column_name,
        any_value(attributes) FILTER (snapshot_time = before_time) AS was,
        any_value(attributes) FILTER (snapshot_time = detected_at) AS now
    FROM steps JOIN snapshot_columns USING (table_name)
    WHERE usable AND seen AND snapshot_time IN (before_time, detected_at)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN was IS NULL THEN 'column_added' WHEN now IS NULL THEN 'column_removed'
        ELSE 'column_changed' END AS change_type,
    CASE WHEN change_type = 'column_changed' THEN array_to_string(list_filter(
        json_keys(to_json(was)), lambda name: (to_json(was) ->> name) IS DISTINCT FROM (to_json(now) ->> name)
    ), ',') END AS changed_attributes
FROM compared
WHERE was IS DISTINCT FROM now
UNION ALL BY NAME
SELECT table_name, detected_at, is_stored, '' AS column_name, 'table_added' AS change_type FROM steps
WHERE usable AND NOT seen
UNION ALL BY NAME
SELECT table_name, false AS is_stored, '' AS column_name, 'table_missing' AS change_type
FROM steps WHERE usable AND is_last AND steps.is_stored
