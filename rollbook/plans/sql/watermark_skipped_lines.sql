SELECT line_id, feed, id, updated_at, mark, NOT EXISTS (FROM raw_rows AS r WHERE r.feed = l.feed AND r.id = l.id)
    AS unseen
FROM marked_lines AS l
WHERE verdict = 'good' AND NOT passes
