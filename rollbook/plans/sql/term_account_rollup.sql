SELECT CASE grouping(c.term_name, c.account_id) WHEN 0 THEN 'account' WHEN 1 THEN 'term' ELSE 'all' END AS level,
    c.term_name, c.account_id, count(*) AS submissions, count(DISTINCT s.course_id) AS courses,
    count(DISTINCT user_id) AS users,
    avg(score) AS avg_score, avg(on_time_flag::INT) AS on_time_rate
FROM submissions AS s LEFT JOIN courses AS c USING (course_id)
GROUP BY ROLLUP (c.term_name, c.account_id)
