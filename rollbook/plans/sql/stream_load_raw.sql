SELECT id, raw_payload, updated_at, ingested_at FROM raw_states WHERE state = 'incremental' AND feed = 'submissions'
