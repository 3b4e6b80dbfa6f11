SELECT
    reading_id,
    event_time,
    max(event_time) OVER (
        ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECONDS AS watermark,
    (epoch_us(watermark) - epoch_us(event_time)) / 1000000 AS seconds_late,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark AS minute_closed
FROM meter_readings
WHERE event_time IS NOT NULL
QUALIFY event_time < watermark
