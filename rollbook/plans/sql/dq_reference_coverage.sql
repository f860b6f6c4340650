WITH links AS (
    SELECT feed, 'user_id' AS field, user_id AS target, EXISTS (FROM users AS u WHERE u.user_id = r.user_id) AS covered
    FROM raw_rows AS r WHERE is_record
    UNION ALL
    SELECT feed, 'course_id', course_id, EXISTS (FROM courses AS c WHERE c.course_id = r.course_id) FROM raw_rows AS r
    WHERE is_record
)
SELECT feed, field, count(covered) AS total_rows, total_rows - count(target) AS null_rows,
    count(target) FILTER (NOT covered) AS dangling_rows, count(*) FILTER (covered) AS covered_rows,
    covered_rows / nullif(total_rows, 0) AS coverage_rate, if(covered_rows < total_rows, 'warn', 'info') AS severity
FROM (VALUES ('enrollments', 'user_id'), ('enrollments', 'course_id'), ('submissions', 'user_id'),
    ('submissions', 'course_id'))
    AS checked (feed, field)
LEFT JOIN links USING (feed, field)
GROUP BY feed, field
