-- The users of each state of the raw layer, with their email and its primary account.
SELECT state, integer_id AS user_id, payload_no, email_normalized, coalesce(top_level, false) AS top_level,
    if(email_normalized IS NULL, NULL, min(integer_id) OVER (PARTITION BY state, email_normalized)) AS primary_user_id
FROM (
    SELECT * FROM raw_states
    WHERE feed = 'users' AND integer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, id ORDER BY ingested_at DESC NULLS LAST,
        raw_payload DESC NULLS LAST) = 1
) LEFT JOIN payload_emails USING (payload_no)
