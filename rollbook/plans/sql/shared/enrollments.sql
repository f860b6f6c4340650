SELECT integer_id AS enrollment_id, updated_at AS raw_updated_at, * FROM raw_rows
WHERE feed = 'enrollments' AND is_record
