WITH gone AS (
    SELECT DISTINCT feed, id, integer_id FROM raw_rows AS r JOIN deleted_ids AS d USING (feed, id)
    WHERE NOT EXISTS (SELECT 1 FROM raw_rows AS o WHERE o.feed = r.feed AND o.id = r.id AND o.updated_at > d.deleted_at)
), accounts AS (
    SELECT user_id, primary_user_id AS old_primary, gone.id IS NOT NULL AS deleted,
        min(if(gone.id IS NULL, user_id, NULL)) OVER (PARTITION BY email_normalized) AS new_primary
    FROM users LEFT JOIN gone ON feed = 'users' AND integer_id = user_id
    WHERE email_normalized IS NOT NULL
), people AS (
    SELECT user_id, CASE WHEN deleted THEN 'deleted' WHEN user_id = old_primary THEN 'kept' ELSE 'inserted' END AS fate,
        row_number() OVER (ORDER BY user_id != old_primary, user_id) AS person_key
    FROM accounts
    WHERE user_id = old_primary OR user_id = new_primary
), offered AS (
    SELECT course_id, course_key, if(gone.id IS NULL, 'kept', 'deleted') AS fate
    FROM courses LEFT JOIN gone ON feed = 'courses' AND integer_id = course_id
), listed (table_name, id, action, person_key, course_key) AS (
    SELECT DISTINCT 'raw_' || r.feed, r.id, if(gone.id IS NULL, 'kept', 'deleted'), NULL::BIGINT, NULL::INT
    FROM raw_rows AS r LEFT JOIN gone ON gone.feed = r.feed AND gone.id = r.id
    UNION ALL SELECT 'identity_map', user_id::VARCHAR, fate, NULL, NULL FROM people
    UNION ALL SELECT 'dim_student', user_id::VARCHAR, fate, person_key, NULL FROM people
    UNION ALL SELECT 'dim_course', course_id::VARCHAR, fate, NULL, course_key FROM offered
    UNION ALL
    SELECT 'identity_exceptions', user_id::VARCHAR, CASE WHEN deleted OR user_id = new_primary THEN 'deleted'
        WHEN old_primary = new_primary THEN 'kept' ELSE 'updated' END, NULL, NULL
    FROM accounts WHERE user_id != old_primary
    UNION ALL
    SELECT 'fact_submission', s.id,
        CASE WHEN gone.id IS NOT NULL THEN 'deleted' WHEN p.fate != 'kept' OR o.fate != 'kept' THEN 'updated'
            ELSE 'kept' END,
        if(p.fate = if(gone.id IS NULL, 'deleted', 'inserted'), NULL, person_key),
        if(gone.id IS NULL AND o.fate = 'deleted', NULL, course_key)
    FROM submissions AS s
    LEFT JOIN gone ON gone.feed = s.feed AND gone.id = s.id
    LEFT JOIN people AS p ON p.user_id = s.user_id
    LEFT JOIN offered AS o ON o.course_id = s.course_id
)
SELECT *, person_key IS NOT NULL AS has_person, course_key IS NOT NULL AS has_course FROM listed
