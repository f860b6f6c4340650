SELECT course_id, user_id, count(*) AS assignments, avg(score) AS avg_score,
    count(*) FILTER (NOT on_time_flag) AS not_on_time,
    rank() OVER (PARTITION BY course_id ORDER BY round(avg(score), 6) DESC) AS course_rank
FROM (
    SELECT * FROM facts
    WHERE person_key IS NOT NULL AND course_id IS NOT NULL AND assignment_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, course_id, assignment_id ORDER BY attempt DESC NULLS LAST, submitted_at DESC NULLS LAST,
        submission_id DESC
    ) = 1
)
GROUP BY course_id, user_id
