WITH batch AS (
    SELECT DISTINCT integer_id AS user_id, address, 'batch' AS origin
    FROM last_good_lines JOIN payload_addresses USING (payload_no)
    WHERE is_record
)
SELECT * FROM batch
UNION
SELECT user_id, address, 'stored' FROM users JOIN payload_addresses USING (payload_no)
WHERE user_id NOT IN (SELECT user_id FROM batch)
