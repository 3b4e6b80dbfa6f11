WITH samples AS (
    SELECT DISTINCT *, round((voltage_v - 230) / 230 * 100, 2) AS fluctuation
    FROM sensor_samples
    WHERE sampled_at IS NOT NULL AND voltage_v IS NOT NULL
)
SELECT
    device_id,
    sampled_at::DATE AS sample_date,
    count(*) AS samples,
    min(fluctuation) AS min_fluct_pct,
    max(fluctuation) AS max_fluct_pct,
    avg(abs(fluctuation)) AS mean_abs_fluct_pct,
    count(*) FILTER (fluctuation >= -10 AND fluctuation < -5) AS drops,
    count(*) FILTER (fluctuation < -10) AS sags
FROM samples
GROUP BY ALL
