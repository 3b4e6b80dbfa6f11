WITH devices AS (
    SELECT
        grid_zone,
        device_id,
        count(*) AS readings,
        count(*) FILTER (fault_num IN (1, 2, 3)) AS fault_readings,
        count(*) FILTER (fault_num = 3) AS blackout_readings
    FROM meter_readings JOIN meters USING (device_id)
    WHERE grid_zone IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY grid_zone ORDER BY fault_readings DESC, blackout_readings DESC, device_id
    )::INTEGER AS zone_rank
FROM devices
WHERE fault_readings > 0
QUALIFY zone_rank <= 3
