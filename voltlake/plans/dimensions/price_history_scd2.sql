WITH minutes AS (
    SELECT
        date_trunc('minute', event_time) AS effective_date,
        last(price_gbp ORDER BY event_time, reading_id) AS price_value
    FROM meter_readings
    WHERE event_time IS NOT NULL AND price_gbp IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM minutes
    QUALIFY price_value IS DISTINCT FROM lag(price_value) OVER (ORDER BY effective_date)
)
SELECT
    *,
    row_number() OVER (ORDER BY effective_date) AS price_id,
    lead(effective_date) OVER (ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM changes
