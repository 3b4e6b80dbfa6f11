SELECT
    device_id,
    lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
    event_time AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds,
    floor(gap_seconds / 5)::BIGINT - 1 AS missed_readings
FROM meter_readings
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY gap_seconds > 60
