SELECT target, user_id, email_normalized, stored_primary AS primary_user_id, last_run FROM refreshed_identities
