SELECT
    reading_id,
    device_id,
    power_kw,
    voltage_v,
    current_a,
    concat_ws(
        ',',
        if(power_kw IS NULL, 'power_missing', NULL),
        if(power_kw < 0, 'power_low', NULL),
        if(power_kw > 500, 'power_high', NULL),
        if(voltage_v IS NULL, 'voltage_missing', NULL),
        if(voltage_v < 100, 'voltage_low', NULL),
        if(voltage_v > 300, 'voltage_high', NULL),
        if(current_a IS NULL, 'current_missing', NULL),
        if(current_a < 0, 'current_low', NULL),
        if(current_a > 1000, 'current_high', NULL)
    ) AS failed_rules
FROM checked_readings
WHERE NOT is_valid
