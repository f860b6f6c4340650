SELECT * FROM marked_lines
WHERE verdict = 'good'
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY delivered_at DESC, line_id DESC) = 1
