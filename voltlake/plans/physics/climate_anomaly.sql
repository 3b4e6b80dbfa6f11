SELECT
    reading_id,
    24 + 9 * sin(pi() * (hour(event_time) - 5) / 12) AS baseline_temperature_c,
    temperature_c - baseline_temperature_c AS temperature_anomaly_c,
    90 - 2 * (temperature_c - 18) AS baseline_humidity_pct,
    humidity_pct - baseline_humidity_pct AS humidity_anomaly_pct
FROM meter_readings
WHERE event_time IS NOT NULL AND temperature_c IS NOT NULL
