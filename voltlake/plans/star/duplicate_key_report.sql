WITH keyed (table_name, id, subject, key_time) AS (
    SELECT 'stored_facts', fact_id, location_id::VARCHAR, aggregated_timestamp FROM stored_facts
    UNION ALL
    SELECT 'stored_locations', location_id, grid_zone, effective_date FROM stored_locations
    UNION ALL
    SELECT 'stored_prices', price_id, if(price_value = 0, '0', price_value::VARCHAR), effective_date
    FROM stored_prices
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, key_time, count(*) AS row_count
FROM keyed
WHERE subject IS NOT NULL AND key_time IS NOT NULL
GROUP BY table_name, subject, key_time
HAVING row_count > 1
