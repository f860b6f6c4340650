WITH changes AS (SELECT * FROM last_good_lines WHERE feed = 'enrollments' AND is_record)
SELECT enrollment_id, user_id, course_id, status, raw_updated_at, ingested_at, 'kept' AS action
FROM enrollments ANTI JOIN changes USING (id)
UNION ALL
SELECT c.integer_id, c.user_id, c.course_id, c.status, c.updated_at,
    if(enrollment_id IS NULL, TIMESTAMP '2025-12-02', e.ingested_at), if(enrollment_id IS NULL, 'inserted', 'updated')
FROM changes AS c LEFT JOIN enrollments AS e USING (id)
