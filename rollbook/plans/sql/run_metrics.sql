SELECT job_run_id, sum(coalesce(denominator, 0))::BIGINT AS records_read, count(*) AS records_written,
    count(*) FILTER (severity = 'warn' AND numerator > 0) AS checks_fail_warn,
    count(*) FILTER (severity = 'error' AND numerator > 0) AS checks_fail_error,
    last(numerator ORDER BY dq_result_id) FILTER (check_name = 'fact_submission.person_fk_coverage')
        AS person_fk_missing,
    last(numerator ORDER BY dq_result_id) FILTER (check_name = 'fact_submission.course_fk_coverage')
        AS course_fk_missing,
    to_json(list(struct_pack(check_name, severity, numerator, denominator) ORDER BY dq_result_id))::VARCHAR
        AS checks_json
FROM check_results
GROUP BY job_run_id
