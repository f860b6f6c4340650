SELECT run.job_run_id, job_name, run.start_time, earlier.job_run_id AS blocking_run_id,
    earlier.end_time AS blocked_until
FROM job_runs AS run JOIN job_runs AS earlier USING (job_name)
WHERE (earlier.start_time, earlier.job_run_id) < (run.start_time, run.job_run_id) AND earlier.end_time > run.start_time
QUALIFY row_number() OVER (PARTITION BY run.job_run_id ORDER BY earlier.end_time DESC, earlier.job_run_id) = 1
