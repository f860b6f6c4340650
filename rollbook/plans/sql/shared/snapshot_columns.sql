SELECT table_name, snapshot_time, (c.value ->> 'name') AS column_name, {
    'char_max_length': (c.value ->> 'char_max_length')::INT, 'collation': (c.value ->> 'collation'),
    'data_type': (c.value ->> 'data_type'), 'default': (c.value ->> 'default'),
    'is_nullable': (c.value ->> 'is_nullable')::BOOLEAN, 'numeric_precision': (c.value ->> 'numeric_precision')::INT,
    'numeric_scale': (c.value ->> 'numeric_scale')::INT, 'ordinal': (c.value ->> 'ordinal')::INT
} AS attributes
FROM snapshot_texts, json_each(CASE WHEN usable THEN schema_json END, '$.columns') AS c
WHERE column_name != ''
QUALIFY row_number() OVER (PARTITION BY table_name, snapshot_time, column_name ORDER BY c.key::INT DESC) = 1
