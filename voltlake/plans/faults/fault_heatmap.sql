WITH week AS (
    SELECT (cell // 24 + 1)::INTEGER AS day_of_week, (cell % 24)::INTEGER AS hour
    FROM range(168) AS cells (cell)
)
SELECT
    day_of_week,
    hour,
    count(fault_num) AS readings,
    count(*) FILTER (fault_num > 0) AS fault_readings,
    max(fault_num) AS max_fault_num,
    avg(fault_num) AS avg_fault_num
FROM week
LEFT JOIN meter_readings ON day_of_week = dayofweek(event_time) + 1 AND hour = hour(event_time)
GROUP BY ALL
