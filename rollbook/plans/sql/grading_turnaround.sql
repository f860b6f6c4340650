SELECT course_id, count(*) FILTER (took >= 0) AS graded, count(*) FILTER (took < 0) AS backdated,
    count(*) - count(took) AS waiting,
    quantile_cont(took, 0.5) FILTER (took >= 0) AS median_hours,
    quantile_cont(took, 0.9) FILTER (took >= 0) AS p90_hours,
    min(submitted_at) FILTER (took IS NULL) AS oldest_waiting_at
FROM (SELECT *, (epoch_us(graded_at) - epoch_us(submitted_at)) / 3600e6 AS took FROM submissions)
WHERE course_id IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY course_id
