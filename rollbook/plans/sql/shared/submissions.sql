SELECT integer_id AS submission_id, updated_at AS raw_updated_at, * FROM raw_rows
WHERE feed = 'submissions' AND is_record
