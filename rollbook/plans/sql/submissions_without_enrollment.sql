SELECT user_id, course_id, count(*) AS submissions, min(submitted_at) AS first_submitted_at,
    max(submitted_at) AS last_submitted_at
FROM submissions ANTI JOIN enrollments USING (user_id, course_id)
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY user_id, course_id
