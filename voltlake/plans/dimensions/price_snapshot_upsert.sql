WITH stored AS (
    SELECT DISTINCT ON (price_value, effective_date) *
    FROM stored_prices
    WHERE price_value IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY price_id DESC
),
seen AS (
    SELECT DISTINCT
        price_gbp AS price_value,
        date_trunc('minute', event_time) AS effective_date,
        true AS is_seen
    FROM meter_readings
    WHERE price_gbp IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    price_value,
    effective_date,
    price_id,
    if(is_seen, NULL, expiry_date) AS expiry_date,
    coalesce(is_seen, is_current, true) AS is_current,
    CASE WHEN price_id IS NULL THEN 'inserted' WHEN is_seen THEN 'updated' ELSE 'kept' END AS action
FROM stored FULL JOIN seen USING (price_value, effective_date)
