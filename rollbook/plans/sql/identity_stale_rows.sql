SELECT target, user_id, stored.email_normalized,
    CASE WHEN primary_user_id IS NULL THEN 'lost_email' WHEN target = 'map' THEN 'demoted' ELSE 'promoted' END AS cause
FROM refreshed_identities AS stored JOIN user_states USING (user_id)
WHERE last_run = 1 AND state = 'full'
