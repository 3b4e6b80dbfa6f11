SELECT DISTINCT
    sample_id,
    if(solar_kw IS NULL, NULL, least(greatest(solar_kw, 0), 300)) AS solar_kw,
    if(wind_kw IS NULL, NULL, least(greatest(wind_kw, 0), 200)) AS wind_kw,
    if(humidity_pct IS NULL, NULL, least(greatest(humidity_pct, 25), 98)) AS humidity_pct,
    if(price_gbp IS NULL, NULL, least(greatest(price_gbp, 0.06), 0.35)) AS price_gbp,
    if(raw.solar_kw NOT BETWEEN 0 AND 300, 1, 0)
    + if(raw.wind_kw NOT BETWEEN 0 AND 200, 1, 0)
    + if(raw.humidity_pct NOT BETWEEN 25 AND 98, 1, 0)
    + if(raw.price_gbp NOT BETWEEN 0.06 AND 0.35, 1, 0) AS clamped_fields
FROM sensor_samples AS raw
