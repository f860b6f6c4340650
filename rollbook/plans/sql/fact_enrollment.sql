SELECT enrollment_id, user_id, course_id, person_key, course_key, person_key IS NOT NULL AS has_person,
    course_key IS NOT NULL AS has_course, folded_status AS status, raw_updated_at,
    user_id IS NOT NULL AND course_id IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, course_id ORDER BY raw_updated_at DESC NULLS LAST, enrollment_id DESC
    ) = 1 AS is_current
FROM enrollments LEFT JOIN students USING (user_id) LEFT JOIN courses USING (course_id)
