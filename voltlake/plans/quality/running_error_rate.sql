SELECT
    device_id,
    count(*) OVER so_far AS events_so_far,
    reading_id,
    count(*) FILTER (NOT is_valid) OVER so_far AS errors_so_far,
    100 * errors_so_far / events_so_far AS error_rate_pct
FROM checked_readings
WINDOW so_far AS (PARTITION BY device_id ORDER BY received_at, reading_id)
QUALIFY events_so_far % 10 = 0 OR lead(reading_id) OVER so_far IS NULL
