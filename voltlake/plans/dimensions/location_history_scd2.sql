WITH observed AS (
    SELECT DISTINCT ON (grid_zone, changed_at)
        grid_zone, changed_at AS effective_date, change_id AS location_id, location_name
    FROM zone_changes
    WHERE grid_zone IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY change_id DESC
),
changes AS (
    SELECT *
    FROM observed
    WINDOW history AS (PARTITION BY grid_zone ORDER BY effective_date)
    QUALIFY
        row_number() OVER history = 1
        OR location_name IS DISTINCT FROM lag(location_name) OVER history
)
SELECT
    *,
    lead(effective_date) OVER (PARTITION BY grid_zone ORDER BY effective_date) AS expiry_date,
    expiry_date IS NULL AS is_current
FROM changes
