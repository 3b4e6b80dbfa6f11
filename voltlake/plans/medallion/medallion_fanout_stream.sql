WITH seen AS (
    SELECT DISTINCT date_trunc('minute', event_time) AS start, price_gbp
    FROM decoded_messages
    WHERE event_time IS NOT NULL
)
SELECT
    'bronze_raw_data' AS table_name,
    count(*) AS row_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM decoded_messages
UNION ALL
SELECT 'silver_validated_data', count(*), min(event_time), max(event_time)
FROM decoded_messages
WHERE is_valid
UNION ALL
SELECT unnest(['dim_time', 'fact_grid_metrics']), count(DISTINCT start), min(start), max(start)
FROM seen
UNION ALL
SELECT 'dim_price', count(*), min(start), max(start) FROM seen WHERE price_gbp IS NOT NULL
