WITH linked AS (
    SELECT *, lag(power_kw) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS before
    FROM valid_readings
    WHERE event_time IS NOT NULL AND voltage_fluct_pct IS NOT NULL
)
SELECT
    fault_num AS reported_fault_num,
    CASE
        WHEN abs(power_kw - before) / greatest(before, 1) > 0.5 THEN 3
        WHEN before IS NOT NULL AND voltage_fluct_pct < -10 THEN 3
        WHEN current_a > 500 THEN 2
        WHEN before IS NOT NULL AND voltage_fluct_pct < -5 THEN 1
        ELSE 0
    END AS rule_fault_num,
    count(*) AS readings,
    count(DISTINCT device_id) AS devices
FROM linked
GROUP BY ALL
