WITH watched (feed, field) AS (
    VALUES ('submissions', 'score'), ('submissions', 'workflow_state'), ('submissions', 'late'),
        ('submissions', 'missing'), ('enrollments', 'status'), ('courses', 'workflow_state'), ('courses', 'term.name')
), cells AS (
    SELECT feed, delivered_at, field, if(field = 'score', score, NULL) AS number,
        CASE field WHEN 'workflow_state' THEN workflow_state WHEN 'status' THEN status WHEN 'term.name' THEN term_name
            WHEN 'late' THEN CAST(late_flag AS VARCHAR) WHEN 'missing' THEN CAST(missing_flag AS VARCHAR) END AS label
    FROM (
        SELECT * FROM typed_payloads WHERE is_record
        QUALIFY row_number() OVER (PARTITION BY feed, delivered_at, id ORDER BY line_id DESC) = 1
    ) JOIN watched USING (feed)
), counted AS (
    SELECT f.feed, f.delivered_at, f.field, number, label, number IS NOT NULL OR label IS NOT NULL AS given,
        count(c.field) FILTER (c.delivered_at IS NULL) AS in_stored, count(c.delivered_at) AS in_file
    FROM (SELECT DISTINCT feed, delivered_at, field FROM export_lines JOIN watched USING (feed)) AS f
    LEFT JOIN cells AS c
        ON c.feed = f.feed AND c.field = f.field AND coalesce(c.delivered_at, f.delivered_at) = f.delivered_at
    GROUP BY f.feed, f.delivered_at, f.field, number, label
), gaps AS (
    SELECT *, in_file / nullif(sum(in_file) OVER side, 0) - in_stored / nullif(sum(in_stored) OVER side, 0) AS gap
    FROM counted
    WINDOW side AS (PARTITION BY feed, delivered_at, field, given)
), running AS (
    SELECT *, sum(gap) OVER (PARTITION BY feed, delivered_at, field, given ORDER BY number) AS gap_so_far FROM gaps
)
SELECT feed, delivered_at, field,
    CAST(sum(if(given, in_stored, 0)) AS BIGINT) AS stored_values,
    CAST(sum(if(given, in_file, 0)) AS BIGINT) AS file_values,
    sum(if(given, 0, in_stored)) / nullif(sum(in_stored), 0) AS stored_null_rate,
    sum(if(given, 0, in_file)) / nullif(sum(in_file), 0) AS file_null_rate,
    if(field = 'score', max(abs(gap_so_far)) FILTER (given), sum(abs(gap)) FILTER (given) / 2) AS distance
FROM running
GROUP BY feed, delivered_at, field
