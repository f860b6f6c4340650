SELECT feed, field, json_type, count(*) - count(line_id) AS raw_rows, count(line_id) AS export_rows,
    CASE count(line_id) WHEN count(*) THEN 'new' WHEN 0 THEN 'gone' ELSE 'both' END AS status
FROM typed_payloads JOIN payload_fields USING (payload_no)
WHERE top_level AND if(line_id IS NULL, is_record, id IS NOT NULL)
GROUP BY feed, field, json_type
