-- The six checks after a first build (cycle 1), and after an incremental load and build (cycle 2).
WITH raw AS (
    SELECT if(state = 'given', 1, 2) AS cycle, * FROM raw_states WHERE state != 'full'
), mapped AS (
    SELECT * FROM (
        SELECT unnest(if(state = 'given', [1, 2], [2])) AS cycle, state, user_id, email_normalized
        FROM user_states WHERE state != 'full' AND user_id = primary_user_id
    ) QUALIFY state = max(state) OVER (PARTITION BY cycle, user_id)
), built AS (
    SELECT unnest(range(cycle, 3)) AS visible_in, * FROM raw
    WHERE is_record AND (cycle = 1 OR (
        SELECT max(r.ingested_at) IS NULL FROM raw_rows AS r WHERE r.feed IN ('courses', 'submissions')
    ) OR ingested_at >= (SELECT max(r.ingested_at) FROM raw_rows AS r WHERE r.feed IN ('courses', 'submissions')))
), stored_facts AS (
    SELECT visible_in AS cycle, id, integer_id,
        EXISTS (FROM mapped AS m WHERE m.cycle = s.cycle AND m.user_id = s.user_id) AS has_person,
        EXISTS (FROM built AS c WHERE c.feed = 'courses' AND c.visible_in = s.cycle AND c.integer_id = s.course_id)
            AS has_course
    FROM built AS s
    WHERE feed = 'submissions'
    QUALIFY s.cycle = max(s.cycle) OVER (PARTITION BY visible_in, id)
), findings (cycle, check_no, checked, offending, sample_key, place) AS (
    SELECT cycle, 1, count(*), count(*) - 1, id, -count(*) FROM raw WHERE feed = 'users' GROUP BY cycle, id
    UNION ALL
    SELECT cycle, 2, 1, (payload_no NOT IN (
        SELECT payload_no FROM payload_fields WHERE field = 'email' AND trim(as_text, ' ') != ''
    ))::INT, id, NULL FROM raw WHERE feed = 'users'
    UNION ALL
    SELECT cycle, 3, count(*), if(count(*) > 1, count(*), 0), email_normalized, -count(*) FROM mapped
    GROUP BY cycle, email_normalized
    UNION ALL SELECT cycle, 4, 1, (NOT has_person)::INT, id, integer_id FROM stored_facts
    UNION ALL SELECT cycle, 5, 1, (NOT has_course)::INT, id, integer_id FROM stored_facts
    UNION ALL
    SELECT cycle, 6, 1, (NOT EXISTS (FROM stored_facts AS f WHERE f.cycle = raw.cycle AND f.id = raw.id))::INT, id, NULL
    FROM raw WHERE feed = 'submissions'
    UNION ALL SELECT n // 6 + 1, n % 6 + 1, 0, 0, NULL, NULL FROM range(12) AS every_check (n)
), totals AS (
    SELECT cycle::INT AS cycle, check_no, sum(offending)::BIGINT AS numerator, sum(checked)::BIGINT AS denominator,
        coalesce(array_to_string((list(sample_key ORDER BY place, sample_key) FILTER (offending > 0))[:10], ','), '')
            AS sample_keys,
        numerator / nullif(denominator, 0) AS ratio
    FROM findings
    GROUP BY cycle, check_no
)
SELECT cycle,
    ['raw.users.pk_unique.duplicate_rows', 'raw.users.email_missing_rate', 'identity_map.email_duplicate_rate',
        'fact_submission.person_fk_coverage', 'fact_submission.course_fk_coverage',
        'reconcile.raw_submissions_vs_fact_submission'][check_no] AS check_name,
    CASE WHEN numerator = 0 OR (check_no = 2 AND ratio <= 0.05) THEN 'info' WHEN check_no = 1 THEN 'error'
        ELSE 'warn' END AS severity,
    CASE WHEN check_no = 1 THEN numerator WHEN check_no < 4 THEN ratio WHEN check_no < 6 THEN 1 - ratio
        ELSE -numerator END AS metric_value,
    numerator, denominator, sample_keys
FROM totals
