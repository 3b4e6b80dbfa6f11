WITH readings AS (
    SELECT DISTINCT ON (device_id, event_time) *
    FROM meter_readings
    WHERE event_time IS NOT NULL AND fault_num BETWEEN 0 AND 3
    ORDER BY reading_id
),
marked AS (
    SELECT
        *,
        lag(fault_num) OVER history > 0
        AND event_time <= lag(event_time) OVER history + INTERVAL 60 SECONDS AS continues
    FROM readings
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE) OVER (
            PARTITION BY device_id ORDER BY event_time
        ) AS episode
    FROM marked
    WHERE fault_num > 0
)
SELECT
    device_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS readings,
    max(fault_num) AS max_fault_num,
    min(voltage_v) AS min_voltage_v
FROM numbered
GROUP BY device_id, episode
