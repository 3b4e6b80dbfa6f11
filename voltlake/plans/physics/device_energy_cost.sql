SELECT
    device_id,
    event_time::DATE AS event_date,
    count(*) AS readings,
    sum(power_kw * 5 / 3600) AS demand_kwh,
    sum(solar_kw * 5 / 3600) AS solar_kwh,
    sum(wind_kw * 5 / 3600) AS wind_kwh,
    sum(grid_in_kw * 5 / 3600) AS import_kwh,
    sum(grid_out_kw * 5 / 3600) AS export_kwh,
    sum(grid_in_kw * 5 / 3600 * price_gbp) AS import_cost_gbp
FROM (SELECT DISTINCT ON (device_id, event_time) * FROM valid_readings ORDER BY reading_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
