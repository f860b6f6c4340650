SELECT job_name, job_run_id, start_time, end_time, status, records_read, records_written, duration_ms, error_message
FROM job_runs
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, job_run_id DESC) = 1
