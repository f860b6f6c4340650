SELECT 'student' AS dimension, user_id AS natural_id, count(*) AS facts, min(submission_id) AS first_submission_id
FROM facts WHERE user_id IS NOT NULL AND person_key IS NULL GROUP BY ALL
UNION ALL
SELECT 'course', course_id, count(*), min(submission_id) FROM facts WHERE course_id IS NOT NULL AND course_key IS NULL
GROUP BY ALL
