-- Each member of every payload object and of its objects term and audit, read as every kind.
WITH members AS (
    SELECT payload_no, m.key AS field, m.type, m.value, true AS top_level
    FROM payloads, json_each(CASE WHEN payload_kind = 'object' THEN raw_payload END) AS m
), with_nested AS (
    SELECT * FROM members
    UNION ALL
    SELECT payload_no, field || '.' || n.key, n.type, n.value, false
    FROM (SELECT * FROM members WHERE type = 'OBJECT' AND field IN ('term', 'audit')) AS m, json_each(m.value) AS n
), scalars AS (
    SELECT payload_no, field, top_level,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
        CASE WHEN type NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN value ->> '$' END AS as_text,
        regexp_replace(as_text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS bare
    FROM with_nested
)
SELECT payload_no, field, top_level, json_type, as_text, bare,
    CASE WHEN json_type = 'number' AND regexp_matches(bare, '[eE]')
        THEN TRY_CAST(trunc(TRY_CAST(bare AS DOUBLE)) AS BIGINT)
        WHEN json_type = 'number' OR regexp_full_match(bare, '[+-]?\d+')
            THEN TRY_CAST(split_part(bare, '.', 1) AS BIGINT)
    END AS as_integer,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bare AS DOUBLE))
        THEN TRY_CAST(bare AS DOUBLE) END AS as_number,
    CASE WHEN json_type = 'boolean' THEN bare = 'true' END AS as_flag,
    CASE WHEN regexp_full_match(bare,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
        THEN TRY_CAST(regexp_extract(bare, '^.{10}(.\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?') AS TIMESTAMP)
            - CASE WHEN regexp_matches(bare, '[+-]\d\d:\d\d$')
                THEN to_minutes(TRY_CAST(bare[-6] || '1'
                    AS INT) * (TRY_CAST(bare[-5:-4] AS INT) * 60 + TRY_CAST(bare[-2:] AS INT)))
                ELSE INTERVAL 0 MINUTE END
    END AS as_time
FROM scalars
