WITH versions AS (
    SELECT DISTINCT ON (grid_zone, effective_date) * FROM stored_locations ORDER BY location_id DESC
),
zoned AS (
    SELECT fact_id, aggregated_timestamp, grid_zone, location_id AS stored_id
    FROM stored_facts LEFT JOIN stored_locations USING (location_id)
),
candidates AS (
    SELECT
        zoned.*,
        if(expiry_date <= aggregated_timestamp, NULL, location_id) AS location_id,
        if(expiry_date <= aggregated_timestamp, NULL, location_name) AS location_name
    FROM zoned
    ASOF LEFT JOIN versions
        ON zoned.grid_zone = versions.grid_zone AND aggregated_timestamp >= effective_date
)
SELECT * EXCLUDE (stored_id), stored_id IS DISTINCT FROM location_id AS key_differs FROM candidates
