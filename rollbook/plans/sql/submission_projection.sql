SELECT submission_id, user_id, course_id, assignment_id, submitted_at, graded_at, due_at, score, attempt,
    late_flag, missing_flag, on_time_flag, workflow_state, raw_updated_at
FROM submissions
