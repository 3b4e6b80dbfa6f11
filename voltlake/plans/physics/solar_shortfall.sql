SELECT
    device_id,
    event_time::DATE AS event_date,
    count(*) AS readings,
    avg(300 * cos((hour(event_time) - 12) * pi() / 12)) AS avg_expected_kw,
    avg(solar_kw) AS avg_solar_kw,
    avg_expected_kw - avg_solar_kw AS avg_shortfall_kw,
    avg_solar_kw / avg_expected_kw AS yield_ratio
FROM meter_readings
WHERE solar_kw IS NOT NULL AND hour(event_time) BETWEEN 7 AND 17
GROUP BY device_id, event_date
