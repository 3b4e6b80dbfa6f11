SELECT
    device_id,
    date_trunc('hour', event_time) AS hour_start,
    avg(power_kw) AS avg_power_kw,
    max(fault_num) AS max_fault_num,
    sum(solar_kw) AS total_solar_generated,
    avg(temperature_c) AS avg_temperature_c,
    count(*) AS event_count
FROM valid_readings
WHERE event_time IS NOT NULL
GROUP BY ALL
