SELECT
    kafka_partition,
    count(*) AS messages,
    count(*) FILTER (is_valid IS NULL) AS skipped,
    count(*) FILTER (NOT is_valid) AS invalid,
    100 * (skipped + invalid) / messages AS error_rate_pct,
    max(kafka_offset) AS last_offset
FROM topic_messages
LEFT JOIN decoded_messages USING (kafka_partition, kafka_offset)
GROUP BY kafka_partition
