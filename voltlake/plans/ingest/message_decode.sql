SELECT * EXCLUDE (received_at, device_id, payload, whole_seconds, is_valid) FROM decoded_messages
