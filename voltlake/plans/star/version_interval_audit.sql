WITH versions (dimension, history, version_id, effective_date, expiry_date, is_current) AS (
    SELECT 'location', grid_zone, location_id, effective_date, expiry_date, is_current
    FROM stored_locations
    UNION ALL
    SELECT 'price', 'network', price_id, effective_date, expiry_date, is_current FROM stored_prices
),
linked AS (
    SELECT
        *,
        lead(effective_date) OVER (
            PARTITION BY dimension, history ORDER BY effective_date, version_id
        ) AS next_start
    FROM versions
    WHERE history IS NOT NULL AND effective_date IS NOT NULL
)
SELECT dimension, version_id, 'no_key' AS defect
FROM versions
WHERE history IS NULL OR effective_date IS NULL
UNION ALL
SELECT dimension, version_id, 'unclosed'
FROM linked
WHERE expiry_date IS NULL AND next_start IS NOT NULL
UNION ALL
SELECT dimension, version_id, 'gap' FROM linked WHERE expiry_date < next_start
UNION ALL
SELECT dimension, version_id, 'overlap' FROM linked WHERE expiry_date > next_start
UNION ALL
SELECT dimension, version_id, 'inverted' FROM linked WHERE expiry_date < effective_date
UNION ALL
SELECT dimension, version_id, 'wrong_flag'
FROM linked
WHERE is_current IS NULL OR is_current = (expiry_date IS NOT NULL)
