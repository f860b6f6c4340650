SELECT course_id, count(*) AS total_rows, total_rows - count(person_key) AS uncovered_rows,
    count(person_key) / total_rows AS coverage_rate,
    if(uncovered_rows > 0, 'warn', 'info') AS severity,
    coalesce(array_to_string(min(submission_id, 10) FILTER (person_key IS NULL), ','), '') AS sample_keys
FROM facts
WHERE course_id IS NOT NULL
GROUP BY course_id
