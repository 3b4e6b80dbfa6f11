WITH members AS (
    SELECT
        event_time::DATE AS event_date,
        unnest([
            'voltage_v', 'current_a', 'power_kw', 'solar_kw', 'wind_kw', 'fault_num',
            'temperature_c', 'humidity_%', 'price'
        ]) AS member,
        unnest([
            voltage_v, current_a, power_kw, solar_kw, wind_kw, fault_num,
            temperature_c, humidity_pct, price_gbp
        ]) AS measured
    FROM decoded_messages
)
SELECT
    event_date,
    member,
    count(*) AS documents,
    count(*) - count(measured) AS null_count,
    min(measured) AS min_value,
    max(measured) AS max_value,
    avg(measured) AS mean_value
FROM members
GROUP BY ALL
