-- Every raw row and every trimmed export line, with the kind of JSON that it holds.
-- DuckDB accepts trailing commas and NaN, so those are ruled out on the text outside strings.
WITH texts AS (
    SELECT 'users' AS feed, * FROM raw_users
    UNION ALL BY NAME SELECT 'courses' AS feed, * FROM raw_courses
    UNION ALL BY NAME SELECT 'enrollments' AS feed, * FROM raw_enrollments
    UNION ALL BY NAME SELECT 'submissions' AS feed, * FROM raw_submissions
    UNION ALL BY NAME
    SELECT *, regexp_replace(line_text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS raw_payload
    FROM export_lines
    WHERE feed IN ('users', 'courses', 'enrollments', 'submissions')
)
SELECT *,
    row_number() OVER () AS payload_no,
    CASE
        WHEN raw_payload IS NULL THEN 'null'
        WHEN NOT json_valid(raw_payload)
            OR regexp_matches(regexp_replace(raw_payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
            THEN 'invalid'
        WHEN regexp_matches(raw_payload, '^\s*\{') THEN 'object'
        WHEN regexp_matches(raw_payload, '^\s*\[') THEN 'array'
        ELSE 'scalar'
    END AS payload_kind
FROM texts
