SELECT
    row_number() OVER (ORDER BY aggregated_timestamp DESC, fact_id DESC)::INTEGER AS row_num,
    * EXCLUDE (time_id, price_id)
FROM stored_facts
WHERE aggregated_timestamp IS NOT NULL
QUALIFY row_num <= 5
