SELECT integer_id AS course_id, name, course_code, workflow_state, start_at, end_at, term_name, sis_course_id,
    account_id, updated_at AS raw_updated_at
FROM raw_rows
WHERE feed = 'courses' AND is_record
