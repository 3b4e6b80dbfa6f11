SELECT
    grid_zone,
    date_trunc('minute', event_time) AS alert_minute,
    count(*) AS blackout_readings,
    min(event_time) AS first_event_time,
    min(voltage_v) AS min_voltage_v
FROM meter_readings LEFT JOIN meters USING (device_id)
WHERE event_time IS NOT NULL AND fault_num = 3
GROUP BY ALL
