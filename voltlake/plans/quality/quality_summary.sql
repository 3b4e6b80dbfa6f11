WITH categories AS (
    SELECT unnest([
        'OK', 'INVALID_POWER', 'INVALID_VOLTAGE', 'INVALID_CURRENT', 'ALL_INVALID', 'ALL'
    ]) AS category
),
memberships AS (
    SELECT reading_id, unnest([flag, if(is_valid, NULL, 'ALL_INVALID'), 'ALL']) AS category
    FROM checked_readings
)
SELECT
    category,
    count(reading_id) AS readings,
    100 * readings / nullif((SELECT count(*) FROM meter_readings), 0) AS share_pct
FROM categories LEFT JOIN memberships USING (category)
GROUP BY category
