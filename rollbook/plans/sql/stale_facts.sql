WITH compared AS (
    SELECT submission_id, raw_updated_at AS fact_version, loaded.updated_at AS raw_version,
        loaded.ingested_at AS backfill_from, concat_ws(',',
            if(fact.user_id IS DISTINCT FROM loaded.user_id, 'user_id', NULL),
            if(fact.course_id IS DISTINCT FROM loaded.course_id, 'course_id', NULL),
            if(fact.assignment_id IS DISTINCT FROM loaded.assignment_id, 'assignment_id', NULL),
            if(fact.submitted_at IS DISTINCT FROM loaded.submitted_at, 'submitted_at', NULL),
            if(fact.graded_at IS DISTINCT FROM loaded.graded_at, 'graded_at', NULL),
            if(fact.due_at IS DISTINCT FROM loaded.due_at, 'due_at', NULL),
            if(fact.score IS DISTINCT FROM loaded.score, 'score', NULL),
            if(fact.attempt IS DISTINCT FROM loaded.attempt, 'attempt', NULL),
            if(fact.late_flag IS DISTINCT FROM loaded.late_flag, 'late_flag', NULL),
            if(fact.missing_flag IS DISTINCT FROM loaded.missing_flag, 'missing_flag', NULL),
            if(fact.workflow_state IS DISTINCT FROM loaded.workflow_state, 'workflow_state', NULL),
            if(raw_updated_at IS DISTINCT FROM loaded.updated_at, 'raw_updated_at', NULL)) AS changed_columns
    FROM submissions AS fact JOIN raw_states AS loaded USING (feed, id)
    WHERE state = 'full' AND loaded.ingested_at IS DISTINCT FROM (SELECT max(ingested_at) FROM raw_submissions)
)
SELECT * FROM compared WHERE changed_columns != ''
