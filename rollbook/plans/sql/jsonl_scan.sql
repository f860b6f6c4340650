SELECT feed, delivered_at, row_number() OVER (PARTITION BY feed, delivered_at ORDER BY line_id) AS line_no,
    raw_payload AS line_text
FROM payloads
WHERE line_id IS NOT NULL
QUALIFY raw_payload != ''
