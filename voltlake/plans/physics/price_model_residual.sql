SELECT
    reading_id,
    hour(event_time) BETWEEN 17 AND 22 AS is_peak,
    0.11 + 0.08 * power_kw / 400 - 0.06 * (solar_kw + wind_kw) / 250
    + if(is_peak, 0.04, 0) AS expected_price_gbp,
    price_gbp - expected_price_gbp AS residual_gbp
FROM valid_readings
WHERE event_time IS NOT NULL AND solar_kw + wind_kw + price_gbp IS NOT NULL
