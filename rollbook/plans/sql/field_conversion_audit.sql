WITH outcomes AS (
    SELECT field, json_type, CASE
        WHEN field = 'attempt' THEN TRY_CAST(as_integer AS INT) IS NOT NULL
        WHEN field = 'score' THEN as_number IS NOT NULL
        WHEN ends_with(field, '_id') THEN as_integer IS NOT NULL
        WHEN ends_with(field, '_at') THEN as_time IS NOT NULL
        ELSE as_flag IS NOT NULL END AS converts
    FROM payload_fields SEMI JOIN submissions USING (payload_no)
    WHERE json_type != 'null'
)
SELECT field, (SELECT count(*) FROM submissions) - count(converts) AS absent, count(*) FILTER (converts) AS usable,
    count(*) FILTER (NOT converts) AS lost, count(*) FILTER (converts AND json_type = 'string') AS from_string
FROM unnest(['user_id', 'course_id', 'assignment_id', 'attempt', 'score', 'submitted_at', 'graded_at', 'due_at',
    'late', 'missing'])
    AS audited (field)
LEFT JOIN outcomes USING (field)
GROUP BY field
