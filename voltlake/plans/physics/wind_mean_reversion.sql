WITH linked AS (
    SELECT
        *,
        lag(wind_kw, 1, 100) OVER (PARTITION BY device_id ORDER BY sampled_at, sample_id) AS before
    FROM (SELECT DISTINCT * FROM sensor_samples)
    WHERE sampled_at IS NOT NULL AND wind_kw IS NOT NULL
)
SELECT
    sample_id,
    device_id,
    least(greatest(before + 0.1 * (120 - before), 0), 200) AS expected_wind_kw,
    wind_kw - expected_wind_kw AS gust_kw
FROM linked
