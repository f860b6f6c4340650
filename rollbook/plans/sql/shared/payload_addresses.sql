-- Every address in every user payload. Sorting by place gives the order of the depth-first search.
WITH RECURSIVE nodes AS (
    SELECT payload_no, n.id AS node, n.parent, n.type, n.value, n.fullkey,
        coalesce(list_position(['email', 'email_address', 'login_id', 'user_email', 'user', 'contact'], n.key), 7)
            AS priority
    FROM (SELECT * FROM payloads WHERE feed = 'users'),
        json_tree(CASE WHEN payload_kind NOT IN ('null', 'invalid') THEN raw_payload END) AS n
), placed AS (
    SELECT *, []::BIGINT[] AS place FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.*, placed.place || [nodes.priority::BIGINT, nodes.node::BIGINT]
    FROM nodes JOIN placed ON nodes.payload_no = placed.payload_no AND nodes.parent = placed.node
), strings AS (
    SELECT payload_no, place, fullkey = '$.email' AS top_level, value ->> '$' AS text FROM placed WHERE type = 'VARCHAR'
    UNION ALL
    SELECT payload_no, [], false, raw_payload FROM payloads WHERE feed = 'users' AND payload_kind = 'invalid'
)
SELECT payload_no, place, top_level, lower(regexp_replace(text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS address
FROM strings
WHERE regexp_full_match(address, '[^\s\pZ\v\x85@]+@[^\s\pZ\v\x85@]+\.[^\s\pZ\v\x85@]+')
