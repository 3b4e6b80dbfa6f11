WITH minutes AS (
    SELECT DISTINCT ON (effective_date) price_id, price_value, effective_date
    FROM stored_prices
    WHERE price_value IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY price_id DESC
),
changes AS (
    SELECT *
    FROM minutes
    QUALIFY price_value IS DISTINCT FROM lag(price_value) OVER (ORDER BY effective_date)
)
SELECT
    *,
    lead(effective_date) OVER (ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM changes
