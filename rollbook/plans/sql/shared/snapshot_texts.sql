-- The stored snapshots, and today's catalog as one more per table, at a time after all others.
WITH texts AS (
    SELECT table_name, snapshot_time, schema_json FROM schema_snapshots
    UNION ALL
    SELECT table_schema || '.' || table_name, 'infinity'::TIMESTAMP, to_json({'columns': list({
        'name': column_name, 'ordinal': ordinal_position, 'data_type': lower(data_type),
        'char_max_length': character_maximum_length, 'numeric_precision': numeric_precision,
        'numeric_scale': numeric_scale,
        'is_nullable': upper(is_nullable) = 'YES', 'default': column_default, 'collation': collation_name
    })})::VARCHAR
    FROM catalog_columns
    GROUP BY 1
)
SELECT *, isfinite(snapshot_time) AS is_stored, json_valid(schema_json)
    AND regexp_matches(schema_json, '^\s*\{') AS usable
FROM texts
