SELECT k.as_text AS id, raw_payload, t.as_time AS updated_at,
    min(delivered_at) OVER (PARTITION BY k.as_text) AS ingested_at
FROM payloads AS p
JOIN payload_fields AS k ON k.payload_no = p.payload_no AND k.field = 'sis_user_id'
LEFT JOIN payload_fields AS t ON t.payload_no = p.payload_no AND t.field = 'audit.synced_at' AND NOT t.top_level
WHERE feed = 'users' AND line_id IS NOT NULL AND (k.json_type = 'string' OR regexp_full_match(k.as_text, '-?\d+'))
QUALIFY row_number() OVER (PARTITION BY k.as_text ORDER BY delivered_at DESC, line_id DESC) = 1
