SELECT ingested_at::DATE AS ingest_date, count(*) AS submissions, count(lag_hours) AS timed,
    avg(lag_hours) AS avg_lag_hours,
    max(lag_hours) AS max_lag_hours, count(*) FILTER (lag_hours > 48) AS late_rows
FROM (SELECT ingested_at, (epoch_us(ingested_at) - epoch_us(submitted_at)) / 3600e6 AS lag_hours FROM submissions)
WHERE ingested_at IS NOT NULL
GROUP BY ingest_date
