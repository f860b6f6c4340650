SELECT user_id, email_normalized, top_level FROM users
