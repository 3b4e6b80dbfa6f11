WITH facts AS (
    SELECT
        grid_zone,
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
names AS (
    SELECT DISTINCT ON (grid_zone, changed_at) * FROM zone_changes ORDER BY change_id DESC
)
SELECT facts.*, location_name
FROM facts
ASOF LEFT JOIN names ON facts.grid_zone = names.grid_zone AND aggregated_timestamp >= changed_at
