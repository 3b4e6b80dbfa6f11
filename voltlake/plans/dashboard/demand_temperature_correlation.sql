WITH scoped AS (
    SELECT
        power_kw,
        temperature_c,
        unnest(['all', 'day', 'hour', 'device']) AS scope,
        unnest([
            'all',
            strftime(event_time, '%Y-%m-%d'),
            strftime(event_time, '%H'),
            coalesce(device_id::VARCHAR, 'unknown')
        ]) AS bucket
    FROM valid_readings
    WHERE event_time IS NOT NULL AND temperature_c IS NOT NULL
)
SELECT
    scope,
    bucket,
    count(*) AS pairs,
    CASE
        WHEN count(DISTINCT power_kw) > 1 AND count(DISTINCT temperature_c) > 1
        THEN corr(power_kw, temperature_c)
    END AS correlation
FROM scoped
GROUP BY ALL
