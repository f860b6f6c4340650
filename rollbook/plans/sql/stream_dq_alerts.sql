SELECT dq_result_id, job_name, check_name, created_at, severity, if(failing, 'opened', 'cleared') AS alert
FROM successful_results
WHERE numerator IS NOT NULL
QUALIFY failing != lag(failing, 1, false) OVER (PARTITION BY job_name, check_name ORDER BY created_at, dq_result_id)
