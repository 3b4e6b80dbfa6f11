SELECT DISTINCT
    sample_id,
    voltage_v * current_a * power_factor / 1000 AS power_kw,
    solar_kw + wind_kw AS renewable_kw,
    if(power_kw < renewable_kw, 0, power_kw - renewable_kw) AS grid_in_kw,
    if(renewable_kw < power_kw, 0, renewable_kw - power_kw) AS grid_out_kw
FROM sensor_samples
