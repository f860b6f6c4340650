WITH overdue AS (
    SELECT course_id, assignment_id, max(due_at) AS last_due_at FROM submissions
    WHERE assignment_id IS NOT NULL GROUP BY ALL HAVING last_due_at < TIMESTAMP '2025-11-01'
), active AS (
    SELECT DISTINCT user_id, course_id FROM enrollments WHERE folded_status = 'active' AND user_id IS NOT NULL
)
SELECT user_id, course_id, assignment_id, last_due_at AS due_at,
    coalesce(bool_or(missing_flag), false) AS flagged_missing
FROM active JOIN overdue USING (course_id) LEFT JOIN submissions USING (user_id, course_id, assignment_id)
GROUP BY user_id, course_id, assignment_id, last_due_at
HAVING count(submitted_at) = 0
