SELECT
    date_trunc('minute', event_time) AS aggregated_timestamp,
    avg(power_kw) AS avg_power_kw,
    max(fault_num) AS max_fault_num,
    sum(solar_kw) AS total_solar_generated,
    avg(temperature_c) AS avg_temperature_c,
    count(*) AS event_count,
    count(DISTINCT received_at::DATE)::INTEGER AS load_count,
    max(received_at::DATE) AS last_load_date
FROM meter_readings
WHERE event_time IS NOT NULL
GROUP BY ALL
