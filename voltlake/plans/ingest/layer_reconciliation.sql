SELECT
    message.received_at::DATE AS arrival_date,
    count(*) AS messages,
    count(*) FILTER (is_valid IS NULL) AS skipped,
    count(is_valid) AS bronze_rows,
    count(*) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(event_time) AS gold_events,
    count(is_valid) - count(event_time) AS untimed_rows
FROM topic_messages AS message
LEFT JOIN decoded_messages USING (kafka_partition, kafka_offset)
GROUP BY ALL
