SELECT
    event_time::DATE AS event_date,
    event_time::TIME >= '17:00' AND event_time::TIME < '23:00' AS is_peak,
    count(*) AS readings,
    avg(power_kw) AS avg_power_kw,
    avg(price_gbp) AS avg_price_gbp,
    if(is_peak, 0.04, 0)::DOUBLE AS surcharge_gbp,
    avg_price_gbp - surcharge_gbp AS avg_base_price_gbp
FROM valid_readings
WHERE event_time IS NOT NULL AND price_gbp IS NOT NULL
GROUP BY event_date, is_peak
