WITH outcomes AS (
    SELECT * FROM successful_results WHERE numerator IS NOT NULL
    QUALIFY dq_result_id = max(dq_result_id) OVER (PARTITION BY job_run_id, check_name)
), placed AS (
    SELECT *, row_number() OVER series AS place, lead(start_time) OVER series AS next_start,
        row_number() OVER (PARTITION BY job_name, check_name, failing ORDER BY start_time, job_run_id)
            AS place_among_alike
    FROM outcomes
    WINDOW series AS (PARTITION BY job_name, check_name ORDER BY start_time, job_run_id)
)
SELECT job_name, check_name, first(job_run_id ORDER BY place) AS first_run_id, min(start_time) AS started_at,
    count(*) AS failed_runs,
    max(numerator) AS worst_numerator, last(next_start ORDER BY place) AS recovered_at
FROM placed
WHERE failing
GROUP BY job_name, check_name, place - place_among_alike
