SELECT table_schema || '.' || table_name AS table_name, column_name, ordinal_position AS ordinal,
    lower(data_type) AS data_type,
    character_maximum_length AS char_max_length, numeric_precision, numeric_scale,
    upper(is_nullable) = 'YES' AS is_nullable,
    column_default, collation_name, count(*) OVER (PARTITION BY table_schema, catalog_columns.table_name)
        AS column_count
FROM catalog_columns
