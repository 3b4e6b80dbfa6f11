-- Every message with the JSON type of its payload and, for an object, its top-level members.
-- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside strings.
WITH typed AS (
    SELECT
        *,
        CASE
            WHEN json_valid(payload) AND NOT regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            )
            THEN json_type(payload)
        END AS payload_type
    FROM topic_messages
),
last_values AS (
    SELECT kafka_partition, kafka_offset, member.key, arg_max(member.value, member.id) AS value
    FROM typed, json_each(CASE WHEN payload_type = 'OBJECT' THEN payload END) AS member
    GROUP BY ALL
),
objects AS (
    SELECT
        kafka_partition,
        kafka_offset,
        map_from_entries(list((key, value))) AS members,
        map_from_entries(
            list((key, try_cast(value AS DOUBLE)))
            FILTER (json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
        ) AS numbers
    FROM last_values
    GROUP BY ALL
)
SELECT * FROM typed LEFT JOIN objects USING (kafka_partition, kafka_offset)
