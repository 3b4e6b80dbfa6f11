SELECT
    event_time::DATE AS event_date,
    count(*) AS bronze_rows,
    count(*) FILTER (is_valid) AS silver_rows,
    count(DISTINCT date_trunc('minute', event_time)) AS fact_rows,
    count(event_time) AS fact_events,
    sum(power_kw) FILTER (is_valid) AS silver_power_kw
FROM decoded_messages
GROUP BY ALL
