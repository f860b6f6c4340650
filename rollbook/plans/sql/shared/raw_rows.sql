SELECT * FROM typed_payloads WHERE line_id IS NULL
