SELECT DISTINCT
    price_gbp AS price_value,
    date_trunc('minute', event_time) AS effective_date,
    NULL::TIMESTAMP AS expiry_date,
    true AS is_current
FROM decoded_messages
WHERE event_time IS NOT NULL AND price_gbp IS NOT NULL
