SELECT
    kafka_partition,
    kafka_offset,
    device_id,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN payload_type IS NOT NULL THEN 'not_object'
        ELSE 'malformed'
    END AS reason,
    payload
FROM message_members
WHERE payload_type IS DISTINCT FROM 'OBJECT'
