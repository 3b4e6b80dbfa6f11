WITH versions AS (
    SELECT * FROM stored_facts UNION ALL BY NAME SELECT * FROM fact_updates
)
SELECT
    * EXCLUDE (update_id) REPLACE (max(fact_id) OVER same_key AS fact_id),
    CASE
        WHEN count(versions.fact_id) OVER same_key = 0 THEN 'inserted'
        WHEN count(update_id) OVER same_key = 0 THEN 'kept'
        ELSE 'updated'
    END AS action
FROM versions
WHERE location_id IS NOT NULL AND aggregated_timestamp IS NOT NULL
WINDOW same_key AS (PARTITION BY location_id, aggregated_timestamp)
QUALIFY row_number() OVER (same_key ORDER BY update_id DESC NULLS LAST, versions.fact_id DESC) = 1
