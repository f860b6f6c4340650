WITH versions AS (
    SELECT * FROM typed_payloads
    WHERE feed = 'submissions' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, delivered_at ORDER BY line_id DESC) = 1
), stamped AS (
    SELECT *, CASE WHEN line_id IS NULL THEN ingested_at
        WHEN raw_payload IS DISTINCT FROM lag(raw_payload) OVER (PARTITION BY id ORDER BY delivered_at NULLS FIRST)
            THEN delivered_at END AS stamp
    FROM versions
), loaded AS (
    SELECT *, last_value(stamp IGNORE NULLS) OVER (PARTITION BY id ORDER BY delivered_at NULLS FIRST) AS final_stamp,
        (SELECT max(ingested_at) FROM raw_submissions) AS boundary
    FROM stamped
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST) = 1
), builds AS (
    SELECT 1 AS build, * FROM submissions
    UNION ALL BY NAME
    SELECT 2 AS build, * FROM loaded WHERE is_record AND (boundary IS NULL OR final_stamp >= boundary)
)
SELECT integer_id AS submission_id, score, graded_at, workflow_state, on_time_flag, updated_at AS raw_updated_at,
    min(build) OVER (PARTITION BY id) AS first_build, build AS last_build
FROM builds
QUALIFY build = max(build) OVER (PARTITION BY id)
