WITH held (scope, email, holders) AS (
    SELECT 'users', email_normalized, count(email_normalized) FROM users GROUP BY ALL
    UNION ALL SELECT 'identity_map', email_normalized, count(*) FROM refreshed_identities WHERE target = 'map'
    GROUP BY ALL
    UNION ALL SELECT unnest(['users', 'identity_map']), NULL, 0
)
SELECT scope, sum(holders)::BIGINT AS rows_with_email, sum(if(holders > 1, holders, 0))::BIGINT AS duplicated_rows,
    count(*) FILTER (holders > 1) AS duplicated_email_values,
    duplicated_rows / nullif(rows_with_email, 0) AS duplicate_rate,
    if(duplicated_rows > 0, 'warn', 'info') AS severity,
    coalesce(array_to_string((list(email ORDER BY holders DESC, email) FILTER (holders > 1))[:10], ','), '')
        AS sample_keys
FROM held
GROUP BY scope
