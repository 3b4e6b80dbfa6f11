-- The values that a published event carries, before its derived ones are rounded.
SELECT
    *,
    fluctuation AS voltage_fluct_pct,
    voltage_v * current_a / 1000 AS apparent,
    if(apparent > abs(power_kw), sqrt(apparent ** 2 - power_kw ** 2), 0) AS reactive_power_kvar,
    power_kw - solar_kw - wind_kw AS balance,
    if(balance < 0, 0, balance) AS grid_in_kw,
    if(balance > 0, 0, -balance) AS grid_out_kw
FROM complete_samples
