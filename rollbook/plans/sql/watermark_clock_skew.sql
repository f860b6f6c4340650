WITH honest AS (
    SELECT feed, delivered_at, greatest(
        (SELECT last_updated_at FROM source_watermarks WHERE source_name = 'load:' || f.feed),
        (SELECT max(l.updated_at) FROM marked_lines AS l
            WHERE l.feed = f.feed AND l.delivered_at < f.delivered_at AND l.updated_at <= l.delivered_at)
    ) AS honest_mark
    FROM (SELECT DISTINCT feed, delivered_at FROM marked_lines) AS f
), harm AS (
    SELECT feed, mark, count(*) AS hidden
    FROM marked_lines JOIN honest USING (feed, delivered_at)
    WHERE updated_at <= mark AND coalesce(updated_at > honest_mark, true)
    GROUP BY feed, mark
), blamed AS (
    SELECT harm.feed, hidden, min(l.delivered_at) AS delivered_at
    FROM harm JOIN marked_lines AS l ON l.feed = harm.feed AND l.updated_at = harm.mark
    GROUP BY harm.feed, harm.mark, hidden
)
SELECT line_id, feed, delivered_at, id, updated_at,
    (epoch_us(updated_at) - epoch_us(delivered_at)) / 3600e6 AS hours_ahead, coalesce(hidden, 0) AS lines_hidden
FROM marked_lines LEFT JOIN blamed USING (feed, delivered_at)
WHERE updated_at > delivered_at
