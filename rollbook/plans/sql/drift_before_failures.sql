SELECT job_run_id, job_name, start_time, detected_at AS last_drift_at, count(table_name) AS changes,
    count(DISTINCT table_name) AS tables_changed
FROM job_runs LEFT JOIN (SELECT * FROM drift_events WHERE is_stored AND change_type != 'table_added')
    ON split_part(job_name, '.', 1) = split_part(table_name, '.', 1) AND detected_at <= start_time
WHERE status = 'failed'
GROUP BY job_run_id, job_name, start_time, detected_at
QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY detected_at DESC) = 1
