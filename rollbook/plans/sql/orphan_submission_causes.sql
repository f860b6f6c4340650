SELECT submission_id, s.user_id,
    CASE WHEN s.user_id IS NULL THEN 'no_user_id' WHEN u.user_id IS NULL THEN 'unknown_user'
        WHEN email_normalized IS NULL THEN 'no_email' ELSE 'duplicate_account' END AS cause,
    primary_user_id
FROM submissions AS s LEFT JOIN users AS u ON s.user_id = u.user_id
WHERE NOT coalesce(u.user_id = primary_user_id, false)
