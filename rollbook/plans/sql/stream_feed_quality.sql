SELECT feed, delivered_at, count(*) AS total_lines, count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'invalid_json') AS invalid_json, count(*) FILTER (verdict = 'not_object') AS not_object,
    count(*) FILTER (verdict = 'missing_id') AS missing_id, count(id) AS good, count(id) - count(updated_at) AS undated,
    max(updated_at) AS newest_update, avg((verdict != 'good')::INT) FILTER (verdict != 'blank') AS reject_rate
FROM marked_lines
GROUP BY feed, delivered_at
