-- The distinct samples from which power can be derived, with that power and their fault class.
WITH linked AS (
    SELECT
        *,
        voltage_v * current_a * power_factor / 1000 AS power_kw,
        lag(voltage_v * current_a * power_factor / 1000) OVER (
            PARTITION BY device_id ORDER BY sampled_at, sample_id
        ) AS previous_power_kw,
        round((voltage_v - 230) / 230 * 100, 2) AS fluctuation
    FROM (SELECT DISTINCT * FROM sensor_samples)
    WHERE sampled_at IS NOT NULL AND voltage_v * current_a * power_factor IS NOT NULL
)
SELECT
    *,
    abs(power_kw - previous_power_kw) / greatest(previous_power_kw, 1) AS power_change,
    CASE
        WHEN previous_power_kw IS NOT NULL AND (power_change > 0.5 OR fluctuation < -10) THEN 3
        WHEN current_a > 500 THEN 2
        WHEN previous_power_kw IS NOT NULL AND fluctuation < -5 THEN 1
        ELSE 0
    END AS fault_num,
    ['normal', 'unstable', 'bad', 'blackout'][fault_num + 1] AS fault_indicator
FROM linked
