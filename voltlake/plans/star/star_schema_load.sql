WITH facts AS (
    SELECT
        strftime(event_time, '%Y%m%d%H%M')::BIGINT AS time_id,
        date_trunc('minute', event_time) AS aggregated_timestamp,
        (dayofweek(event_time) + 1)::INTEGER AS day_of_week,
        avg(power_kw) AS avg_power_kw,
        count(*) AS event_count,
        last(price_gbp ORDER BY event_time, reading_id) FILTER (price_gbp IS NOT NULL) AS price
    FROM meter_readings
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT time_id AS price_id, price AS price_value, aggregated_timestamp AS price_effective_date
    FROM facts
    WHERE price IS NOT NULL
    QUALIFY price IS DISTINCT FROM lag(price) OVER (ORDER BY aggregated_timestamp)
)
SELECT * EXCLUDE (price)
FROM facts ASOF LEFT JOIN versions ON aggregated_timestamp >= price_effective_date
