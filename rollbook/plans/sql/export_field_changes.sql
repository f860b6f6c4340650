WITH compared AS (
    SELECT submission_id, l.line_id,
        unnest(['user_id', 'course_id', 'assignment_id', 'attempt', 'submitted_at', 'graded_at', 'due_at', 'score',
            'late_flag', 'missing_flag', 'workflow_state']) AS name,
        to_json(s) AS stored, to_json(l) AS exported
    FROM submissions AS s JOIN last_good_lines AS l USING (feed, id)
)
SELECT submission_id, replace(name, '_flag', '') AS field,
    CASE WHEN (stored ->> name) IS NULL THEN 'set' WHEN (exported ->> name) IS NULL THEN 'cleared'
        ELSE 'changed' END AS change, line_id
FROM compared
WHERE (stored ->> name) IS DISTINCT FROM (exported ->> name)
