SELECT submissions.*, person_key, course_key, email_normalized AS student_email, courses.course_id AS dim_course_id
FROM submissions LEFT JOIN students USING (user_id) LEFT JOIN courses USING (course_id)
