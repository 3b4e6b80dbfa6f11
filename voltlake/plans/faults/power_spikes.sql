SELECT
    sample_id, device_id, sampled_at, power_kw, previous_power_kw, power_change * 100 AS spike_pct
FROM complete_samples
WHERE spike_pct > 50
