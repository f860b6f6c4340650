SELECT integer_id AS submission_id, user_id, course_id, score, on_time_flag, updated_at AS raw_updated_at,
    person_key IS NOT NULL AS has_person, course_key IS NOT NULL AS has_course, line_id
FROM typed_payloads LEFT JOIN students USING (user_id) LEFT JOIN courses USING (course_id)
WHERE feed = 'submissions' AND is_record
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1
