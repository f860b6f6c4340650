SELECT 'users' AS source, 'raw_users' AS table_name, count(*) AS row_count FROM raw_users
UNION ALL SELECT 'submissions', 'raw_submissions', count(*) FROM raw_submissions
UNION ALL SELECT 'courses', 'raw_courses', count(*) FROM raw_courses
UNION ALL SELECT 'enrollments', 'raw_enrollments', count(*) FROM raw_enrollments
UNION ALL SELECT 'sections', NULL, 0
