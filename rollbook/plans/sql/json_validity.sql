SELECT feed, payload_kind, count(*) AS total_rows, count(*) - count(integer_id) AS bad_id_rows,
    count(*) FILTER (as_text != id AND (json_type = 'string' OR regexp_full_match(as_text, '-?\d+'))) AS other_id_rows
FROM raw_rows AS r LEFT JOIN payload_fields AS f ON f.payload_no = r.payload_no AND f.field = 'id'
GROUP BY feed, payload_kind
