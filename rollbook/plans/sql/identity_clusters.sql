WITH RECURSIVE links AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY address) AS b
    FROM users JOIN payload_addresses USING (payload_no)
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT b, origin FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = user_id
    WHERE origin < b
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size FROM reached
GROUP BY user_id
