SELECT * FROM source_watermarks
UNION ALL
SELECT source_name, NULL, TIMESTAMP '2025-12-02'
FROM unnest(['load:users', 'load:courses', 'load:enrollments', 'load:submissions']) AS seeds (source_name)
ANTI JOIN source_watermarks USING (source_name)
