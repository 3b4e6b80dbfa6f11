WITH versions AS (
    SELECT DISTINCT ON (effective_date) * FROM stored_prices ORDER BY price_id DESC
),
candidates AS (
    SELECT
        fact_id,
        aggregated_timestamp,
        fact.price_id AS stored_id,
        if(expiry_date <= aggregated_timestamp, NULL, versions.price_id) AS price_id,
        if(expiry_date <= aggregated_timestamp, NULL, price_value) AS price_value
    FROM stored_facts AS fact
    ASOF LEFT JOIN versions ON aggregated_timestamp >= effective_date
)
SELECT * EXCLUDE (stored_id), stored_id IS DISTINCT FROM price_id AS key_differs FROM candidates
