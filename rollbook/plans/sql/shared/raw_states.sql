-- The raw layer as 'given', after a 'full' load and after an 'incremental' one.
WITH winners AS (
    SELECT state, feed, id, payload_no, min(delivered_at) OVER (PARTITION BY state, feed, id) AS first_delivered_at
    FROM (SELECT *, unnest(if(passes, ['full', 'incremental'], ['full'])) AS state FROM marked_lines
        WHERE verdict = 'good')
    QUALIFY row_number() OVER (PARTITION BY state, feed, id ORDER BY delivered_at DESC, line_id DESC) = 1
), stored AS (
    SELECT unnest(['given', 'full', 'incremental']) AS state, feed, id, payload_no, ingested_at FROM raw_rows
), merged AS (
    SELECT state, coalesce(winners.payload_no, stored.payload_no) AS payload_no,
        if(stored.payload_no IS NULL, first_delivered_at, ingested_at) AS ingested_at
    FROM stored FULL JOIN winners USING (state, feed, id)
)
SELECT state, merged.ingested_at, typed_payloads.* EXCLUDE (ingested_at)
FROM merged JOIN typed_payloads USING (payload_no)
