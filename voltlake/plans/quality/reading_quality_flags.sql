SELECT
    reading_id,
    device_id,
    event_time,
    flag AS data_quality_flag,
    if(is_valid, 100, 0) AS quality_score
FROM checked_readings
