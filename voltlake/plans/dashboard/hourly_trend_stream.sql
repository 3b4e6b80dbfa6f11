WITH minutes AS (
    SELECT
        date_trunc('minute', event_time) AS start,
        count(*) AS events,
        avg(power_kw) AS power,
        sum(solar_kw) AS solar,
        max(fault_num) AS fault
    FROM meter_readings
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    date_trunc('hour', start) AS hour_start,
    count(*)::INTEGER AS minutes,
    sum(events)::BIGINT AS event_count,
    avg(power) AS avg_power_kw,
    max(power) AS peak_minute_power_kw,
    sum(solar) AS total_solar_generated,
    max(fault) AS max_fault_num
FROM minutes
GROUP BY ALL
