SELECT job_run_id, check_name, job_name, metric_value, lag(metric_value) OVER series AS previous_value,
    avg(metric_value) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_mean
FROM (
    SELECT * FROM successful_results WHERE isfinite(metric_value)
    QUALIFY dq_result_id = max(dq_result_id) OVER (PARTITION BY job_run_id, check_name)
)
WINDOW series AS (PARTITION BY job_name, check_name ORDER BY start_time, job_run_id)
