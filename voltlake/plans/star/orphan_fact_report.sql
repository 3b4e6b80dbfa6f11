SELECT *
FROM (
    SELECT fact_id, 'time' AS dimension, time_id AS missing_id
    FROM stored_facts ANTI JOIN stored_times USING (time_id)
    UNION ALL
    SELECT fact_id, 'location', location_id
    FROM stored_facts ANTI JOIN stored_locations USING (location_id)
    UNION ALL
    SELECT fact_id, 'price', price_id
    FROM stored_facts ANTI JOIN stored_prices USING (price_id)
)
WHERE missing_id IS NOT NULL
