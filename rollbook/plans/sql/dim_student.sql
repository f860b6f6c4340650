SELECT user_id, row_number() OVER (ORDER BY first_run, user_id) AS person_key, email_normalized,
    'email_exact' AS match_method, 100::DOUBLE AS match_confidence, first_run
FROM refreshed_identities
WHERE target = 'map'
