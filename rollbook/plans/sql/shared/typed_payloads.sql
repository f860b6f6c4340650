-- Every raw row and export line with the fields of all feeds. A line takes its id and time from its payload.
WITH pivoted AS (
    SELECT payload_no,
        any_value(as_text) FILTER (field = 'id' AND (json_type = 'string' OR regexp_full_match(as_text, '-?\d+')))
            AS own_id,
        any_value(as_time) FILTER (field = 'updated_at') AS own_time,
        any_value(as_integer) FILTER (field = 'user_id') AS user_id,
        any_value(as_integer) FILTER (field = 'course_id') AS course_id,
        any_value(as_integer) FILTER (field = 'assignment_id') AS assignment_id,
        any_value(as_integer) FILTER (field = 'account_id') AS account_id,
        TRY_CAST(any_value(as_integer) FILTER (field = 'attempt') AS INT) AS attempt,
        any_value(as_time) FILTER (field = 'submitted_at') AS submitted_at,
        any_value(as_time) FILTER (field = 'graded_at') AS graded_at,
        any_value(as_time) FILTER (field = 'due_at') AS due_at,
        any_value(as_time) FILTER (field = 'start_at') AS start_at,
        any_value(as_time) FILTER (field = 'end_at') AS end_at,
        any_value(as_number) FILTER (field = 'score') AS score,
        any_value(as_flag) FILTER (field = 'late') AS late_flag,
        any_value(as_flag) FILTER (field = 'missing') AS missing_flag,
        any_value(as_text) FILTER (field = 'workflow_state') AS workflow_state,
        any_value(as_text) FILTER (field = 'status') AS status,
        any_value(nullif(lower(bare), '')) FILTER (field = 'status') AS folded_status,
        any_value(as_text) FILTER (field = 'name') AS name,
        any_value(as_text) FILTER (field = 'course_code') AS course_code,
        any_value(as_text) FILTER (field = 'sis_course_id') AS sis_course_id,
        any_value(as_text) FILTER (field = 'term.name' AND NOT top_level) AS term_name
    FROM payload_fields
    GROUP BY payload_no
), identified AS (
    SELECT * EXCLUDE (id, updated_at, own_id, own_time),
        if(line_id IS NULL, id, own_id) AS id,
        if(line_id IS NULL, updated_at, if(own_id IS NULL, NULL, own_time)) AS updated_at
    FROM payloads LEFT JOIN pivoted USING (payload_no)
)
SELECT *,
    CASE WHEN regexp_full_match(id, '0|-?[1-9]\d*') THEN TRY_CAST(id AS BIGINT) END AS integer_id,
    integer_id IS NOT NULL AND payload_kind = 'object' AS is_record,
    CASE WHEN submitted_at IS NOT NULL AND due_at IS NOT NULL THEN submitted_at <= due_at
        WHEN late_flag OR missing_flag THEN false END AS on_time_flag
FROM identified
