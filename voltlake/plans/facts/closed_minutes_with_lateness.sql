-- The closed minutes with all their readings counted, and how many of those came too late.
WITH arrivals AS (
    SELECT
        *,
        date_trunc('minute', event_time) AS aggregated_timestamp,
        aggregated_timestamp + INTERVAL 65 SECONDS AS closes_at,
        max(event_time) OVER () AS newest,
        max(event_time) OVER (
            ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM meter_readings
    WHERE event_time IS NOT NULL
)
SELECT
    aggregated_timestamp,
    strftime(aggregated_timestamp, '%Y%m%d%H%M')::BIGINT AS time_id,
    avg(power_kw) AS avg_power_kw,
    max(fault_num) AS max_fault_num,
    sum(solar_kw) AS total_solar_generated,
    avg(temperature_c) AS avg_temperature_c,
    count(*) AS event_count,
    count(*) FILTER (closes_at <= newest_before) AS late
FROM arrivals
WHERE closes_at <= newest
GROUP BY ALL
