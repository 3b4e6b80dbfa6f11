SELECT
    fault_num,
    fault_indicator,
    count(*) AS readings,
    count(DISTINCT device_id) AS devices,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    (
        fault_num || ' ' || fault_indicator IN ('0 normal', '1 unstable', '2 bad', '3 blackout')
    ) IS TRUE AS is_standard
FROM meter_readings
GROUP BY fault_num, fault_indicator
