"""Boundary tests for rules and formulas, using hand-calculated expected values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from voltlake.functions import clock, electrical, faults, tariff, validity, weather
from voltlake.functions.common import clamp


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_validation_flags_first_failure_and_lists_all_failed_rules(spark):
    cases = {
        (0.0, 100.0, 0.0): ("OK", 100, ""),
        (500.0, 300.0, 1000.0): ("OK", 100, ""),
        (-0.01, 230.0, 1.0): ("INVALID_POWER", 0, "power_low"),
        (500.01, 230.0, None): ("INVALID_POWER", 0, "power_high,current_missing"),
        (math.nan, 230.0, 1.0): ("INVALID_POWER", 0, "power_high"),
        (1.0, 99.99, 1000.01): ("INVALID_VOLTAGE", 0, "voltage_low,current_high"),
        (1.0, 300.01, 1.0): ("INVALID_VOLTAGE", 0, "voltage_high"),
        (1.0, 230.0, -0.01): ("INVALID_CURRENT", 0, "current_low"),
        (None, None, None): (
            "INVALID_POWER",
            0,
            "power_missing,voltage_missing,current_missing",
        ),
    }
    validation_result = F.struct(
        validity.quality_flag(), validity.quality_score(), validity.failed_rules()
    )
    schema = "power_kw double, voltage_v double, current_a double"
    assert evaluate(spark, validation_result, schema, list(cases)) == list(
        cases.values()
    )


def test_classify_fault_uses_highest_severity_and_exclusive_thresholds(spark):
    cases = {
        (100.0, 100.0, -5.0, 500.0): "normal",
        (150.0, 100.0, 0.0, 1.0): "normal",
        (0.5, 0.0, 0.0, 1.0): "normal",
        (100.0, 100.0, -5.01, 1.0): "unstable",
        (100.0, 100.0, -10.0, 1.0): "unstable",
        (100.0, 100.0, -7.0, 500.01): "bad",
        (100.0, 100.0, -10.01, 600.0): "blackout",
        (49.9, 100.0, 0.0, 1.0): "blackout",
        (100.0, None, -20.0, 1.0): "normal",
        (100.0, None, -20.0, 600.0): "bad",
    }
    label = faults.fault_label(
        faults.classify_fault(*map(F.col, ("power", "before", "fluctuation")))
    )
    schema = "power double, before double, fluctuation double, current_a double"
    assert evaluate(spark, label, schema, list(cases)) == list(cases.values())


def test_power_and_grid_flows_propagate_null_inputs(spark):
    real_power = electrical.real_power()
    flows = F.array(
        real_power,
        electrical.reactive_power(electrical.apparent_power(), real_power),
        electrical.grid_import(real_power),
        electrical.grid_export(real_power),
    )
    cases = {
        (250.0, 200.0, 0.8, 10.0, 5.0): [40.0, 30.0, 25.0, 0.0],
        (250.0, 200.0, 1.0, 40.0, 20.0): [50.0, 0.0, 0.0, 10.0],
        (250.0, 200.0, -1.5, 0.0, None): [-75.0, 0.0, None, None],
        (250.0, 200.0, None, 0.0, 0.0): [None, None, None, None],
    }
    columns = (*electrical.POWER_INPUT_COLUMNS, "solar_kw", "wind_kw")
    schema = ", ".join(f"{name} double" for name in columns)
    assert evaluate(spark, flows, schema, list(cases)) == list(cases.values())


def test_peak_surcharge_applies_from_5pm_until_11pm(spark):
    times = [
        datetime(2024, 3, 2, *time) for time in ((16, 59), (17, 0), (22, 59), (23, 0))
    ]
    price = tariff.target_price(F.lit(200.0), "time")
    schema = "time timestamp_ntz, solar_kw double, wind_kw double"
    prices = evaluate(spark, price, schema, [(time, 100.0, 25.0) for time in times])
    assert prices == pytest.approx([0.12, 0.16, 0.16, 0.12])


def test_weather_baselines(spark):
    hour = F.col("hour")
    baselines = F.array(
        weather.clear_sky_solar(hour), weather.baseline_temperature(hour)
    )
    night, morning, noon = evaluate(spark, baselines, "hour int", [(5,), (8,), (12,)])
    assert night == pytest.approx([0, 24])
    assert morning == pytest.approx([150, 24 + 9 * math.sqrt(0.5)])
    assert noon[0] == 300


def test_calendar_fields_are_derived_at_minute_grain(spark):
    times = [(datetime(2024, 2, 29, 23, 59, 59),), (datetime(2024, 3, 3),)]
    calendar_struct = F.struct(*clock.calendar_fields("time"))
    assert evaluate(spark, calendar_struct, "time timestamp_ntz", times) == [
        (202402292359, 2024, 2, 29, 23, 59, 5, False),
        (202403030000, 2024, 3, 3, 0, 0, 1, True),
    ]


def test_from_epoch_seconds_truncates_fractions_and_nulls_out_of_range_values(spark):
    cases = {
        0.0: datetime(1970, 1, 1),
        59.999: datetime(1970, 1, 1, 0, 0, 59),
        253402300799.5: datetime(9999, 12, 31, 23, 59, 59),
        253402300800.0: None,
        -1.0: None,
        1e300: None,
    }
    timestamp = clock.from_epoch_seconds(F.col("value"))
    assert evaluate(spark, timestamp, "double", list(cases)) == list(cases.values())


def test_clamp_preserves_null(spark):
    clamped = clamp(F.col("value"), 0, 1)
    assert evaluate(spark, clamped, "double", [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
