SELECT
    date_trunc('hour', event_time) AS hour_start,
    count(*) AS readings,
    sum(power_kw) AS demand_kw,
    sum(greatest(0, least(power_kw, solar_kw + wind_kw))) AS covered_kw,
    covered_kw / nullif(demand_kw, 0) AS efficiency
FROM valid_readings
WHERE event_time IS NOT NULL AND solar_kw + wind_kw IS NOT NULL
GROUP BY hour_start
