SELECT
    table_name,
    event_time::DATE AS event_date,
    count(*) AS row_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    sum(power_kw) AS total_power_kw
FROM (
    SELECT 'bronze_raw_data' AS table_name, * FROM decoded_messages
    UNION ALL
    SELECT 'silver_validated_data', *
    FROM decoded_messages
    WHERE power_kw BETWEEN 0 AND 500
        AND voltage_v BETWEEN 100 AND 300
        AND current_a BETWEEN 0 AND 1000
)
GROUP BY ALL
