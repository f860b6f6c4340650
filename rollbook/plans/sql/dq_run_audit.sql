SELECT job_run_id, 'dq.run_checks' AS job_name, 'success' AS status, false AS has_error,
    sum(denominator)::BIGINT AS records_read,
    6::BIGINT AS records_written, count(*) FILTER (severity = 'warn') AS checks_fail_warn,
    count(*) FILTER (severity = 'error') AS checks_fail_error, 6::BIGINT AS stored_results
FROM (SELECT unnest(if(check_name LIKE '%fact%', [3], [2, 3]))::BIGINT AS job_run_id, * FROM cycle_checks
    WHERE cycle = 1)
GROUP BY job_run_id
UNION ALL
SELECT 1, 'dq.run_checks', 'failed', true, NULL, NULL, NULL, NULL, 0
