SELECT DISTINCT
    sample_id,
    device_id,
    voltage_v * current_a / 1000 AS apparent_kva,
    apparent_kva * power_factor AS power_kw,
    if(
        apparent_kva <= abs(power_kw), 0, sqrt(apparent_kva * apparent_kva - power_kw * power_kw)
    ) AS reactive_power_kvar
FROM sensor_samples
