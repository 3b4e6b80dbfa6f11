WITH events AS (
    SELECT *, date_trunc('minute', event_time) AS aggregated_timestamp
    FROM decoded_messages
    WHERE event_time IS NOT NULL
),
facts AS (
    SELECT
        grid_zone,
        aggregated_timestamp,
        strftime(aggregated_timestamp, '%Y%m%d%H%M')::BIGINT AS time_id,
        avg(power_kw) AS avg_power_kw,
        max(fault_num) AS max_fault_num,
        sum(solar_kw) AS total_solar_generated,
        avg(temperature_c) AS avg_temperature_c,
        count(*) AS event_count
    FROM events LEFT JOIN meters USING (device_id)
    GROUP BY ALL
),
prices AS (
    SELECT
        aggregated_timestamp AS priced_minute,
        last(price_gbp ORDER BY event_time, kafka_partition, kafka_offset) AS price_value
    FROM events
    WHERE price_gbp IS NOT NULL
    GROUP BY ALL
),
locations AS (
    SELECT DISTINCT ON (grid_zone, effective_date) *
    FROM stored_locations
    WHERE grid_zone IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY location_id DESC
)
SELECT
    facts.*,
    if(expiry_date <= aggregated_timestamp, NULL, location_id) AS location_id,
    if(expiry_date <= aggregated_timestamp, NULL, location_name) AS location_name,
    price_value
FROM facts
ASOF LEFT JOIN prices ON aggregated_timestamp >= priced_minute
ASOF LEFT JOIN locations
    ON facts.grid_zone = locations.grid_zone AND aggregated_timestamp >= effective_date
