SELECT assignment_id, count(*) AS scores, min(score) AS min_score, quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS p75, max(score) AS max_score,
    avg(score) AS avg_score
FROM submissions
WHERE assignment_id IS NOT NULL AND score IS NOT NULL
GROUP BY assignment_id
