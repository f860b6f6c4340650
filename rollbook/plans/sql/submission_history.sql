WITH known AS (
    SELECT * FROM typed_payloads
    WHERE feed = 'submissions' AND is_record
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1
), changes AS (
    SELECT * FROM known
    WINDOW versions AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
    QUALIFY row_number() OVER versions = 1 OR score IS DISTINCT FROM lag(score) OVER versions
        OR workflow_state IS DISTINCT FROM lag(workflow_state) OVER versions
)
SELECT integer_id AS submission_id, row_number() OVER versions AS version, updated_at AS valid_from,
    lead(updated_at) OVER versions AS valid_to, score, workflow_state
FROM changes
WINDOW versions AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
