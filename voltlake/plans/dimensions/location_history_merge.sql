WITH heads AS (
    SELECT DISTINCT ON (grid_zone)
        grid_zone, location_id AS head_id, location_name AS head_name, effective_date AS head_start
    FROM stored_locations
    WHERE effective_date IS NOT NULL
    ORDER BY effective_date DESC, location_id DESC
),
later AS (
    SELECT DISTINCT ON (grid_zone, changed_at) *
    FROM zone_changes LEFT JOIN heads USING (grid_zone)
    WHERE grid_zone IS NOT NULL AND changed_at > coalesce(head_start, '-infinity')
    ORDER BY change_id DESC
),
opened AS (
    SELECT *
    FROM later
    WINDOW history AS (PARTITION BY grid_zone ORDER BY changed_at)
    QUALIFY
        (head_id IS NULL AND row_number() OVER history = 1)
        OR location_name IS DISTINCT FROM lag(location_name, 1, head_name) OVER history
),
closed AS (
    SELECT head_id AS location_id, min(changed_at) AS closed_at FROM opened GROUP BY ALL
)
SELECT
    grid_zone,
    effective_date,
    location_id AS stored_id,
    location_name,
    coalesce(closed_at, expiry_date) AS expiry_date,
    if(closed_at IS NULL, is_current, false) AS is_current
FROM stored_locations LEFT JOIN closed USING (location_id)
UNION ALL
SELECT
    grid_zone,
    changed_at,
    NULL,
    location_name,
    lead(changed_at) OVER (PARTITION BY grid_zone ORDER BY changed_at) AS next_start,
    next_start IS NULL
FROM opened
