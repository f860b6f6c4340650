WITH outcomes AS (
    SELECT feed, id, list(DISTINCT raw_payload) FILTER (state = 'full') AS in_full,
        list(DISTINCT raw_payload) FILTER (state = 'incremental') AS in_increments
    FROM raw_states
    GROUP BY feed, id
)
SELECT feed, id, if(in_increments IS NULL, 'lost', 'different') AS problem,
    last(line_id ORDER BY delivered_at, line_id) AS full_line_id,
    last(line_id ORDER BY delivered_at, line_id) FILTER (passes) AS incremental_line_id
FROM outcomes JOIN marked_lines USING (feed, id)
WHERE in_full IS DISTINCT FROM in_increments
GROUP BY ALL
