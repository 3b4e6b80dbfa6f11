WITH linked AS (
    SELECT
        *,
        coalesce(
            lead(effective_date) OVER (PARTITION BY grid_zone ORDER BY effective_date, location_id),
            if(expiry_date >= effective_date, expiry_date, NULL)
        ) AS mended
    FROM stored_locations
    WHERE grid_zone IS NOT NULL AND effective_date IS NOT NULL
)
SELECT * EXCLUDE (mended) REPLACE (mended AS expiry_date, mended IS NULL AS is_current) FROM linked
UNION ALL
SELECT * FROM stored_locations WHERE grid_zone IS NULL OR effective_date IS NULL
