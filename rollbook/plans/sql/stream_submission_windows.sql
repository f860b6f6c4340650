SELECT course_id, submitted_at::DATE AS submitted_date, count(*) AS submissions, count(score) AS scored,
    avg(score) AS avg_score,
    count(*) FILTER (submitted_at > due_at) AS past_due
FROM last_good_lines
WHERE feed = 'submissions' AND is_record AND course_id IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY course_id, submitted_date
