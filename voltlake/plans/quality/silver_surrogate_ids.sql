SELECT reading_id, row_number() OVER (ORDER BY received_at, reading_id) AS id, received_at
FROM valid_readings
