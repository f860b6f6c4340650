SELECT payload_no, first(address ORDER BY place) AS email_normalized, bool_or(top_level) AS top_level
FROM payload_addresses
GROUP BY payload_no
