SELECT
    kafka_partition * (1::BIGINT << 48) + kafka_offset AS reading_id,
    * EXCLUDE (kafka_partition, kafka_offset, payload, whole_seconds, is_valid)
FROM decoded_messages
