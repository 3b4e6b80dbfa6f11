WITH periods AS (
    SELECT
        grain,
        date_trunc(grain, aggregated_timestamp)::TIMESTAMP AS period_start,
        count(*) AS fact_rows,
        avg(avg_power_kw) AS avg_power_kw,
        sum(total_solar_generated) AS total_solar_generated,
        max(max_fault_num) AS max_fault_num,
        sum(event_count)::BIGINT AS event_count
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM stored_facts)
    WHERE aggregated_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT periods.*, periods.avg_power_kw / nullif(earlier.avg_power_kw, 0) AS power_vs_previous
FROM periods
LEFT JOIN periods AS earlier
    ON earlier.grain = periods.grain
    AND earlier.period_start + ('1 ' || earlier.grain)::INTERVAL = periods.period_start
