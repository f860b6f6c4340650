WITH typed AS (
    SELECT *, date_trunc('month', start_time)::DATE AS month,
        CASE WHEN status = 'failed' THEN string_split(error_message, ':')[1] END AS error_type,
        count(error_type) OVER (PARTITION BY job_name, month, error_type) AS times
    FROM job_runs
)
SELECT job_name, month, count(*) AS runs, count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures, runs - successes - failures AS unfinished,
    successes / nullif(successes + failures, 0) AS success_rate,
    quantile_cont(duration_ms::DOUBLE, 0.5) FILTER (status = 'success') AS median_duration_ms,
    first(error_type ORDER BY times DESC, error_type) AS top_error_type
FROM typed
GROUP BY job_name, month
