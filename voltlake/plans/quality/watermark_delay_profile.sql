WITH arrivals AS (
    SELECT
        event_time,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS minute_end,
        max(event_time) OVER (
            ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM meter_readings
    WHERE event_time IS NOT NULL
),
delays AS (
    SELECT unnest([0, 5, 30, 60, 300, 1800, 3600, 21600, 86400, 172800]) AS delay_seconds
),
counts AS (
    SELECT
        delay_seconds,
        (SELECT count(*) FROM arrivals) AS readings,
        (
            SELECT count(*) FROM arrivals WHERE event_time < newest - to_seconds(delay_seconds)
        ) AS late_readings,
        (
            SELECT count(*) FROM arrivals WHERE minute_end <= newest - to_seconds(delay_seconds)
        ) AS lost_readings
    FROM delays
)
SELECT *, 100 * lost_readings / nullif(readings, 0) AS lost_pct FROM counts
