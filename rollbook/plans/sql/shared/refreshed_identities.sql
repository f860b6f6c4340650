-- Both identity tables after a run on the given users and another after a full load.
SELECT if(user_id = primary_user_id, 'map', 'exception') AS target, user_id, email_normalized,
    nullif(primary_user_id, user_id) AS stored_primary,
    if(state = 'given', 1, 2) AS last_run,
    min(last_run) OVER (PARTITION BY target, user_id) AS first_run
FROM user_states
WHERE state != 'incremental' AND email_normalized IS NOT NULL
QUALIFY last_run = max(last_run) OVER (PARTITION BY target, user_id)
