WITH merged AS (
    SELECT *, min(if(state = 'given', 1, 2)) OVER (PARTITION BY id) AS first_run
    FROM raw_states
    WHERE feed = 'courses' AND is_record AND state != 'incremental'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY state = 'given') = 1
)
SELECT integer_id AS course_id, row_number() OVER (ORDER BY first_run, integer_id)::INT AS course_key, name,
    course_code,
    workflow_state, start_at, end_at, term_name, sis_course_id, account_id, updated_at AS raw_updated_at, first_run
FROM merged
