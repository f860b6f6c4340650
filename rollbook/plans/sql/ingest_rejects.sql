SELECT line_id, feed, delivered_at, verdict AS reason, line_text FROM marked_lines
WHERE verdict NOT IN ('good', 'blank')
