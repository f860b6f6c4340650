SELECT c.course_id, c.course_code,
    (SELECT count(DISTINCT e.user_id) FROM enrollments AS e WHERE e.course_id = c.course_id) AS enrolled_users,
    count(submission_id) AS submissions, count(DISTINCT person_key) AS students, count(score) AS scored,
    avg(score) AS avg_score, avg(on_time_flag::INT) AS on_time_rate
FROM courses AS c LEFT JOIN facts USING (course_id)
GROUP BY c.course_id, c.course_code
