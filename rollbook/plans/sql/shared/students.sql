SELECT user_id, email_normalized, row_number() OVER (ORDER BY user_id) AS person_key FROM users
WHERE user_id = primary_user_id
