SELECT job_name, severity, job_run_id, start_time, count(*) AS checks,
    sum(coalesce(numerator, 0))::BIGINT AS offending_rows,
    count(*) - count(numerator) AS skipped_checks
FROM (
    SELECT * FROM job_runs WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, job_run_id DESC) = 1
) JOIN check_results USING (job_run_id)
GROUP BY ALL
