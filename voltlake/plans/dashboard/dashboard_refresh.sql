WITH covered AS (
    SELECT 'all' AS scope, * FROM stored_facts
    UNION ALL
    SELECT 'last_7_days', *
    FROM stored_facts
    QUALIFY aggregated_timestamp > max(aggregated_timestamp) OVER () - INTERVAL 7 DAYS
)
SELECT
    scope,
    count(fact_id) AS fact_rows,
    avg(avg_power_kw) AS avg_power_kw,
    sum(avg_power_kw * event_count) FILTER (event_count > 0)
    / sum(event_count) FILTER (event_count > 0 AND avg_power_kw IS NOT NULL) AS weighted_power_kw,
    sum(total_solar_generated) AS total_solar_generated,
    max(max_fault_num) AS max_fault_num,
    sum(event_count)::BIGINT AS event_count,
    (max(max_fault_num) >= 3) IS TRUE AS alert
FROM (VALUES ('all'), ('last_7_days')) AS scopes (scope)
LEFT JOIN covered USING (scope)
GROUP BY scope
