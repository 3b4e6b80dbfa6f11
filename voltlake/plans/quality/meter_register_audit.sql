WITH senders AS (
    SELECT device_id, count(*) AS readings
    FROM meter_readings
    WHERE device_id IS NOT NULL
    GROUP BY ALL
),
issues AS (
    SELECT device_id, 'unregistered' AS issue FROM senders ANTI JOIN meters USING (device_id)
    UNION ALL
    SELECT device_id, 'silent' FROM meters ANTI JOIN senders USING (device_id)
    UNION ALL
    SELECT device_id, if(grid_zone IS NULL, 'no_zone', 'unknown_zone')
    FROM meters ANTI JOIN stored_locations USING (grid_zone)
)
SELECT device_id, issue, grid_zone, coalesce(readings, 0) AS readings
FROM issues LEFT JOIN meters USING (device_id) LEFT JOIN senders USING (device_id)
