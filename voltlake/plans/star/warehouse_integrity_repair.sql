WITH starts AS (
    SELECT DISTINCT ON (effective_date) price_id, price_value, effective_date
    FROM stored_prices
    WHERE price_value IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY price_id DESC
),
prices AS (
    SELECT *
    FROM starts
    QUALIFY price_value IS DISTINCT FROM lag(price_value) OVER (ORDER BY effective_date)
),
locations AS (
    SELECT DISTINCT ON (grid_zone, effective_date) *
    FROM stored_locations
    WHERE grid_zone IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY location_id DESC
),
facts AS (
    SELECT stored_facts.*, grid_zone
    FROM stored_facts LEFT JOIN stored_locations USING (location_id)
),
mended AS (
    SELECT
        fact_id,
        aggregated_timestamp,
        strftime(aggregated_timestamp, '%Y%m%d%H%M')::BIGINT AS time_id,
        locations.location_id,
        prices.price_id,
        [facts.time_id, facts.location_id, facts.price_id] AS stored_keys
    FROM facts
    ASOF LEFT JOIN prices ON aggregated_timestamp >= prices.effective_date
    ASOF LEFT JOIN locations
        ON facts.grid_zone = locations.grid_zone
        AND aggregated_timestamp >= locations.effective_date
)
SELECT
    * EXCLUDE (stored_keys),
    CASE
        WHEN location_id IS NULL THEN 'no_key'
        WHEN fact_id < max(fact_id) OVER (PARTITION BY location_id, aggregated_timestamp)
            THEN 'duplicate'
        WHEN stored_keys IS DISTINCT FROM [time_id, location_id, price_id] THEN 'rekeyed'
        ELSE 'kept'
    END AS outcome
FROM mended
