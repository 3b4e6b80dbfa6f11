SELECT
    fact.* EXCLUDE (time_id, location_id, price_id),
    hour,
    day_of_week,
    is_weekend,
    grid_zone,
    location_name,
    price_value
FROM stored_facts AS fact
LEFT JOIN stored_times USING (time_id)
LEFT JOIN stored_locations USING (location_id)
LEFT JOIN stored_prices USING (price_id)
