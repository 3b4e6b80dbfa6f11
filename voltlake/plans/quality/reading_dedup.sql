SELECT reading_id, device_id, event_time, power_kw, price_gbp, count(*) OVER resent AS copies
FROM meter_readings
WHERE event_time IS NOT NULL
WINDOW resent AS (PARTITION BY device_id, event_time)
QUALIFY row_number() OVER (resent ORDER BY received_at, reading_id) = 1
UNION ALL
SELECT reading_id, device_id, event_time, power_kw, price_gbp, 1
FROM meter_readings
WHERE event_time IS NULL
