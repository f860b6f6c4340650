SELECT line_id, feed, id, raw_payload, updated_at FROM marked_lines WHERE verdict = 'good'
