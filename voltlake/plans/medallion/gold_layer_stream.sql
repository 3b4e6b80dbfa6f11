WITH seen AS (
    SELECT DISTINCT date_trunc('minute', event_time) AS start, price_gbp
    FROM decoded_messages
    WHERE event_time IS NOT NULL
)
SELECT
    unnest(['dim_time', 'fact_grid_metrics']) AS table_name,
    count(DISTINCT start) AS row_count,
    min(start) AS first_time,
    max(start) AS last_time
FROM seen
UNION ALL
SELECT 'dim_price', count(*), min(start), max(start) FROM seen WHERE price_gbp IS NOT NULL
