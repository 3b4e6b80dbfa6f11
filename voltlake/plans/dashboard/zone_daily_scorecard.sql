WITH readings AS (
    SELECT DISTINCT ON (device_id, event_time) *
    FROM checked_readings
    WHERE event_time IS NOT NULL
    ORDER BY reading_id
)
SELECT
    grid_zone,
    event_time::DATE AS event_date,
    count(*) AS readings,
    count(DISTINCT device_id) AS devices,
    100 * count(*) FILTER (NOT is_valid) / count(*) AS error_rate_pct,
    avg(power_kw) FILTER (is_valid) AS avg_power_kw,
    max(power_kw) FILTER (is_valid) AS peak_power_kw,
    first(date_trunc('minute', event_time) ORDER BY power_kw DESC, event_time)
        FILTER (is_valid) AS peak_minute,
    count(*) FILTER (is_valid AND fault_num > 0) AS fault_readings
FROM readings LEFT JOIN meters USING (device_id)
GROUP BY ALL
