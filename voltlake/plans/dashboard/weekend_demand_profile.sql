SELECT
    is_weekend,
    hour,
    count(*) AS fact_rows,
    avg(avg_power_kw) AS avg_power_kw,
    max(avg_power_kw) AS peak_power_kw,
    sum(total_solar_generated) AS total_solar_generated
FROM stored_facts LEFT JOIN stored_times USING (time_id)
GROUP BY ALL
