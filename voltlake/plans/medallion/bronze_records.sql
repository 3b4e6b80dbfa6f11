-- The bronze table, with the members of its JSON record as columns.
SELECT
    kafka_partition,
    kafka_offset,
    event_time AS ingestion_timestamp,
    whole_seconds::BIGINT AS timestamp,
    voltage_v,
    current_a,
    power_kw,
    solar_kw,
    wind_kw,
    fault_num,
    fault_indicator,
    temperature_c,
    humidity_pct AS "humidity_%",
    price_gbp AS price
FROM decoded_messages
