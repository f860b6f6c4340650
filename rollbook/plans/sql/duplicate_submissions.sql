SELECT submission_id, user_id, assignment_id, attempt,
    first_value(submission_id) OVER (copies ORDER BY submitted_at NULLS LAST, submission_id) AS original_id,
    count(*) OVER copies AS group_size
FROM submissions
WHERE user_id IS NOT NULL AND assignment_id IS NOT NULL AND attempt IS NOT NULL
WINDOW copies AS (PARTITION BY user_id, assignment_id, attempt)
QUALIFY submission_id != original_id
