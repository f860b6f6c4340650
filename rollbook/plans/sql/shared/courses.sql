SELECT integer_id AS course_id, CAST(row_number() OVER (ORDER BY integer_id) AS INT) AS course_key,
    course_code, term_name, account_id, ingested_at AS course_ingested_at
FROM raw_rows WHERE feed = 'courses' AND is_record
