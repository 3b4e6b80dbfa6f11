WITH seen AS (
    SELECT DISTINCT
        strftime(event_time, '%Y%m%d%H%M')::BIGINT AS time_id,
        year(event_time)::INTEGER AS year,
        month(event_time)::INTEGER AS month,
        day(event_time)::INTEGER AS day,
        hour(event_time)::INTEGER AS hour,
        minute(event_time)::INTEGER AS minute,
        (dayofweek(event_time) + 1)::INTEGER AS day_of_week,
        dayname(event_time) IN ('Saturday', 'Sunday') AS is_weekend
    FROM meter_readings
    WHERE event_time IS NOT NULL
)
SELECT *, false AS inserted FROM stored_times
UNION ALL BY NAME
SELECT *, true AS inserted FROM seen ANTI JOIN stored_times USING (time_id)
