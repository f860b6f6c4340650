WITH visits AS (
    SELECT course_id, user_id, date_trunc('week', submitted_at)::DATE AS week_start, count(*) AS handed_in
    FROM submissions
    WHERE course_id IS NOT NULL AND user_id IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT course_id, week_start, sum(handed_in)::BIGINT AS submissions, count(*) AS active_users,
    count(*) FILTER (week_start = list_min(all_weeks)) AS new_users,
    count(*) FILTER (list_contains(all_weeks, week_start - 7)) AS returning_users,
    sum(new_users) OVER (PARTITION BY course_id ORDER BY week_start)::BIGINT AS users_to_date
FROM (SELECT *, list(week_start) OVER (PARTITION BY course_id, user_id) AS all_weeks FROM visits)
GROUP BY course_id, week_start
