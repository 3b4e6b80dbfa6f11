WITH versions AS (
    SELECT 1 AS step, fact_id AS version, * EXCLUDE (fact_id) FROM stored_facts
    UNION ALL BY NAME
    SELECT 2 AS step, update_id AS version, * EXCLUDE (update_id) FROM fact_updates
    UNION ALL BY NAME
    SELECT
        3 AS step,
        1 AS location_id,
        date_trunc('minute', event_time) AS aggregated_timestamp,
        avg(power_kw) AS avg_power_kw,
        sum(solar_kw) AS total_solar_generated,
        max(fault_num) AS max_fault_num,
        count(*) AS event_count
    FROM meter_readings
    GROUP BY ALL
),
states AS (
    SELECT *
    FROM (VALUES (1, 'loaded'), (2, 'corrected'), (3, 'backfilled')) AS stages (last_step, stage)
    JOIN versions ON step <= last_step
    WHERE location_id IS NOT NULL AND aggregated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stage, location_id, aggregated_timestamp ORDER BY step DESC, version DESC
    ) = 1
)
SELECT
    stage,
    aggregated_timestamp::DATE AS fact_date,
    count(*) AS fact_rows,
    avg(avg_power_kw) AS avg_power_kw,
    sum(total_solar_generated) AS total_solar_generated,
    max(max_fault_num) AS max_fault_num,
    sum(event_count)::BIGINT AS event_count,
    coalesce(max(max_fault_num) >= 3, false) AS alert
FROM states
GROUP BY ALL
