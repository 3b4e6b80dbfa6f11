-- Every reading with its quality flag.
SELECT
    *,
    CASE
        WHEN (power_kw BETWEEN 0 AND 500) IS NOT TRUE THEN 'INVALID_POWER'
        WHEN (voltage_v BETWEEN 100 AND 300) IS NOT TRUE THEN 'INVALID_VOLTAGE'
        WHEN (current_a BETWEEN 0 AND 1000) IS NOT TRUE THEN 'INVALID_CURRENT'
        ELSE 'OK'
    END AS flag,
    flag = 'OK' AS is_valid
FROM meter_readings
