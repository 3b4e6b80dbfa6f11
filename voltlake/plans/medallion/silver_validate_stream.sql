SELECT
    * EXCLUDE (
        received_at, device_id, payload, whole_seconds, is_valid,
        reactive_power_kvar, power_factor, grid_in_kw, grid_out_kw, voltage_fluct_pct
    )
    RENAME (event_time AS event_timestamp, humidity_pct AS humidity_perc),
    'OK' AS data_quality_flag,
    100 AS quality_score
FROM decoded_messages
WHERE is_valid
