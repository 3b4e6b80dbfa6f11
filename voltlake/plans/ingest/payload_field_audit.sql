WITH declared AS (
    SELECT
        unnest([
            'timestamp', 'voltage_v', 'current_a', 'power_kw', 'reactive_power_kvar',
            'power_factor', 'solar_kw', 'wind_kw', 'grid_in_kw', 'grid_out_kw', 'voltage_fluct_%',
            'fault_indicator', 'fault_num', 'temperature_c', 'humidity_%',
            'electricity_price_gbp_per_kwh'
        ]) AS member,
        true AS is_declared
),
seen AS (
    SELECT unnest(map_keys(members)) AS member, unnest(map_values(members)) AS value
    FROM message_members
),
judged AS (
    SELECT
        member,
        is_declared IS TRUE AS is_declared,
        json_type(value) AS kind,
        CASE
            WHEN is_declared IS NULL THEN true
            WHEN member = 'fault_indicator' THEN kind = 'VARCHAR'
            WHEN member = 'fault_num'
                THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS INTEGER) IS NOT NULL
            ELSE kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        END AS fits
    FROM seen FULL JOIN declared USING (member)
)
SELECT
    member,
    is_declared,
    count(*) FILTER (kind <> 'NULL' AND fits) AS ok_count,
    (SELECT count(*) FROM decoded_messages) - count(kind) AS missing_count,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (kind <> 'NULL' AND NOT fits) AS mistyped_count
FROM judged
GROUP BY member, is_declared
