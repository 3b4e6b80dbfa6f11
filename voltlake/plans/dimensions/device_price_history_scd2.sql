WITH observed AS (
    SELECT device_id, event_time, arg_max(price_gbp, reading_id) AS price_value
    FROM meter_readings
    WHERE event_time IS NOT NULL AND price_gbp IS NOT NULL
    GROUP BY ALL
),
-- Within a run of one price, the two row numbers keep their distance.
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY device_id, price_value ORDER BY event_time) AS run
    FROM observed
),
versions AS (
    SELECT device_id, min(event_time) AS effective_date, price_value, count(*) AS readings
    FROM runs
    GROUP BY device_id, price_value, run
)
SELECT
    *,
    lead(effective_date) OVER (PARTITION BY device_id ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM versions
