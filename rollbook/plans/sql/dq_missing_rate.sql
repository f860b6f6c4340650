SELECT required.feed, path, count(r.id) AS total_rows,
    count(*) FILTER (payload_kind IN ('invalid', 'scalar')) AS invalid_json_rows,
    total_rows - count(*) FILTER (trim(as_text, ' ') != '') AS missing_rows,
    missing_rows / nullif(total_rows, 0) AS missing_rate, if(missing_rate > 0.05, 'warn', 'info') AS severity
FROM (VALUES ('users', 'email'), ('users', 'sis_user_id'), ('courses', 'term.name'), ('enrollments', 'status'),
    ('submissions', 'user_id'))
    AS required (feed, path)
LEFT JOIN raw_rows AS r USING (feed)
LEFT JOIN payload_fields AS f ON f.payload_no = r.payload_no AND f.field = path
GROUP BY required.feed, path
