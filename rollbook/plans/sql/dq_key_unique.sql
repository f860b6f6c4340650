WITH keyed (check_name, row_key) AS (
    SELECT 'users.id', id FROM raw_users
    UNION ALL SELECT 'enrollments.user_course', user_id || '/' || course_id FROM enrollments
    UNION ALL SELECT 'submissions.user_assignment_attempt', user_id || '/' || assignment_id || '/' || attempt
    FROM submissions
)
SELECT check_name, count(keyed.check_name) AS total_rows, count(DISTINCT row_key) AS distinct_keys,
    total_rows - distinct_keys AS duplicate_rows, total_rows - count(row_key) AS null_key_rows,
    if(duplicate_rows > 0, 'error', 'info') AS severity
FROM unnest(['users.id', 'enrollments.user_course', 'submissions.user_assignment_attempt']) AS names (check_name)
LEFT JOIN keyed USING (check_name)
GROUP BY check_name
