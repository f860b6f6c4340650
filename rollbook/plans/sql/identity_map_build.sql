SELECT user_id, 'map' AS target, email_normalized, 'email_exact' AS match_method, 100 AS match_confidence
FROM users WHERE user_id = primary_user_id
UNION ALL BY NAME
SELECT user_id, 'exception' AS target, email_normalized, 'duplicate_email' AS reason, 'warn' AS severity,
    primary_user_id
FROM users WHERE user_id != primary_user_id
