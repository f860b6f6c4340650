SELECT feed, id, ingested_at, integer_id IS NULL AS bad_id, payload_kind FROM raw_rows WHERE NOT is_record
