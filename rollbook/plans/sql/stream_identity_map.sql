SELECT user_id, email_normalized, primary_user_id, user_id = primary_user_id AS is_primary
FROM user_states
WHERE state = 'full' AND email_normalized IS NOT NULL
