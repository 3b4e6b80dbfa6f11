-- The messages whose payload is one JSON object, with a typed column for each declared member.
SELECT
    kafka_partition,
    kafka_offset,
    received_at,
    device_id,
    payload,
    trunc(numbers['timestamp']) AS whole_seconds,
    CASE
        WHEN whole_seconds BETWEEN 0 AND 253402300799
        THEN make_timestamp(whole_seconds::BIGINT * 1000000)
    END AS event_time,
    numbers['voltage_v'] AS voltage_v,
    numbers['current_a'] AS current_a,
    numbers['power_kw'] AS power_kw,
    numbers['reactive_power_kvar'] AS reactive_power_kvar,
    numbers['power_factor'] AS power_factor,
    numbers['solar_kw'] AS solar_kw,
    numbers['wind_kw'] AS wind_kw,
    numbers['grid_in_kw'] AS grid_in_kw,
    numbers['grid_out_kw'] AS grid_out_kw,
    numbers['voltage_fluct_%'] AS voltage_fluct_pct,
    CASE
        WHEN json_type(members['fault_indicator']) = 'VARCHAR'
        THEN members['fault_indicator'] ->> '$'
    END AS fault_indicator,
    CASE
        WHEN json_type(members['fault_num']) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(members['fault_num'] AS INTEGER)
    END AS fault_num,
    numbers['temperature_c'] AS temperature_c,
    numbers['humidity_%'] AS humidity_pct,
    numbers['electricity_price_gbp_per_kwh'] AS price_gbp,
    (
        power_kw BETWEEN 0 AND 500
        AND voltage_v BETWEEN 100 AND 300
        AND current_a BETWEEN 0 AND 1000
    ) IS TRUE AS is_valid
FROM message_members
WHERE payload_type = 'OBJECT'
