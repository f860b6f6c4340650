SELECT check_results.*, job_name, start_time, severity IN ('warn', 'error') AND numerator > 0 AS failing
FROM check_results JOIN job_runs USING (job_run_id)
WHERE status = 'success'
