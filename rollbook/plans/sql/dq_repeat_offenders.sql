SELECT job_name, check_name, (k.value ->> '$') AS sample_key, count(DISTINCT job_run_id) AS runs,
    min(start_time) AS first_seen_at, max(start_time) AS last_seen_at
FROM successful_results, json_each(CASE WHEN json_valid(sample_keys)
    AND regexp_matches(sample_keys, '^\s*\[') THEN sample_keys END) AS k
WHERE k.type = 'VARCHAR'
GROUP BY ALL
HAVING runs > 1
