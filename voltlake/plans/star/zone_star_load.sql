WITH facts AS (
    SELECT
        grid_zone,
        strftime(event_time, '%Y%m%d%H%M')::BIGINT AS time_id,
        date_trunc('minute', event_time) AS aggregated_timestamp,
        avg(power_kw) AS avg_power_kw,
        max(fault_num) AS max_fault_num,
        sum(solar_kw) AS total_solar_generated,
        avg(temperature_c) AS avg_temperature_c,
        count(*) AS event_count
    FROM meter_readings LEFT JOIN meters USING (device_id)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
minute_prices AS (
    SELECT
        strftime(event_time, '%Y%m%d%H%M')::BIGINT AS price_id,
        last(price_gbp ORDER BY event_time, reading_id) AS price
    FROM meter_readings
    WHERE event_time IS NOT NULL AND price_gbp IS NOT NULL
    GROUP BY ALL
),
prices AS (
    SELECT price_id
    FROM minute_prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (ORDER BY price_id)
),
changes AS (
    SELECT DISTINCT ON (grid_zone, changed_at) *
    FROM zone_changes
    WHERE grid_zone IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY change_id DESC
),
locations AS (
    SELECT *
    FROM changes
    WINDOW history AS (PARTITION BY grid_zone ORDER BY changed_at)
    QUALIFY
        row_number() OVER history = 1
        OR location_name IS DISTINCT FROM lag(location_name) OVER history
)
SELECT facts.*, price_id, change_id AS location_id
FROM facts
ASOF LEFT JOIN prices ON time_id >= price_id
ASOF LEFT JOIN locations
    ON facts.grid_zone = locations.grid_zone AND aggregated_timestamp >= changed_at
