SELECT feed, delivered_at,
    count(*) FILTER (passes) AS success,
    count(*) FILTER (verdict = 'good' AND NOT passes) AS skipped,
    count(*) FILTER (verdict NOT IN ('good', 'blank')) AS failed,
    any_value(mark) AS last_watermark,
    max(updated_at) FILTER (passes) AS new_watermark
FROM marked_lines
GROUP BY ALL
