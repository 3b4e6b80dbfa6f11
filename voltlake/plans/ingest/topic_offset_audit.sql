WITH linked AS (
    SELECT
        *,
        kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset)
        - 1 AS gap
    FROM topic_messages
)
SELECT
    kafka_partition,
    count(*) AS message_count,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS longest_gap,
    max(received_at) AS last_received_at
FROM linked
GROUP BY ALL
