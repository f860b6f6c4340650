-- Export lines with their verdict and the watermark in force for their file.
SELECT typed_payloads.*,
    CASE WHEN raw_payload = '' THEN 'blank' WHEN payload_kind = 'invalid' THEN 'invalid_json'
        WHEN payload_kind != 'object' THEN 'not_object' WHEN id IS NULL THEN 'missing_id' ELSE 'good' END AS verdict,
    greatest(last_updated_at, max(typed_payloads.updated_at) OVER (
        PARTITION BY feed ORDER BY delivered_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )) AS mark,
    verdict = 'good' AND coalesce(typed_payloads.updated_at > mark, true) AS passes
FROM typed_payloads LEFT JOIN source_watermarks ON source_name = 'load:' || feed
WHERE line_id IS NOT NULL
