WITH derived AS (
    SELECT *, voltage_v * current_a / 1000 AS apparent, power_kw - (solar_kw + wind_kw) AS deficit
    FROM meter_readings
),
checks (reading_id, field, reported, expected) AS (
    SELECT reading_id, 'power_kw', power_kw, apparent * power_factor FROM derived
    UNION ALL
    SELECT
        reading_id,
        'reactive_power_kvar',
        reactive_power_kvar,
        if(apparent <= abs(power_kw), 0, sqrt(apparent * apparent - power_kw * power_kw))
    FROM derived
    UNION ALL
    SELECT reading_id, 'grid_in_kw', grid_in_kw, if(deficit < 0, 0, deficit) FROM derived
    UNION ALL
    SELECT reading_id, 'grid_out_kw', grid_out_kw, if(deficit > 0, 0, -deficit) FROM derived
    UNION ALL
    SELECT reading_id, 'voltage_fluct_pct', voltage_fluct_pct, (voltage_v - 230) / 230 * 100
    FROM derived
)
SELECT * FROM checks WHERE abs(reported - expected) > 0.015
