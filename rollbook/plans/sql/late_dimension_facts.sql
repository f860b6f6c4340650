WITH arrivals AS (
    SELECT if(feed = 'users', 'student', 'course') AS dimension, integer_id AS natural_id,
        min(ingested_at) AS arrived_at
    FROM raw_rows
    WHERE (feed = 'users' AND integer_id IN (SELECT user_id FROM students)) OR (feed = 'courses' AND is_record)
    GROUP BY ALL
), named (dimension, natural_id, ingested_at) AS (
    SELECT 'student', user_id, ingested_at FROM submissions
    UNION ALL SELECT 'course', course_id, ingested_at FROM submissions
)
SELECT dimension, natural_id, arrived_at, count(*) AS early_facts, min(ingested_at) AS backfill_from
FROM arrivals JOIN named USING (dimension, natural_id)
WHERE ingested_at < arrived_at
GROUP BY ALL
