SELECT
    * EXCLUDE (time_id, price_id),
    (row_number() OVER sorted - 1) // 1000 + 1 AS page,
    ((row_number() OVER sorted - 1) % 1000 + 1)::INTEGER AS line
FROM stored_facts
WHERE aggregated_timestamp >= '2024-02-17' AND aggregated_timestamp < '2024-02-24'
WINDOW sorted AS (ORDER BY aggregated_timestamp, fact_id)
