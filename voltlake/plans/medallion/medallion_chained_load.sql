SELECT
    strftime(event_time, '%Y%m%d%H%M')::BIGINT AS time_id,
    date_trunc('minute', event_time) AS aggregated_timestamp,
    avg(power_kw) AS avg_power_kw,
    max(fault_num) AS max_fault_num,
    sum(solar_kw) AS total_solar_generated,
    avg(temperature_c) AS avg_temperature_c,
    count(*) AS event_count
FROM (SELECT DISTINCT ON (device_id, payload) * FROM decoded_messages WHERE is_valid)
WHERE event_time IS NOT NULL
GROUP BY ALL
