"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.support.archives import (
    complete,
    read_rows,
    make_reading,
    valid_readings,
    write_archive,
)
from tests.support.results import assert_same_rows, collect_rows
from voltlake.plans.dashboard.charts import correlation_scatter_sample
from voltlake.plans.dashboard.tiles import active_devices_approx
from voltlake.plans.dashboard.zones import voltage_percentiles_approx


def assert_device_counts_are_close(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in complete(
        read_rows(data_dir, "meter_readings"), "device_id", "event_time"
    ):
        hour = row["event_time"].replace(minute=0, second=0, microsecond=0)
        rows_by_period["hour", hour].append(row)
        rows_by_period["day", hour.replace(hour=0)].append(row)

    estimates = active_devices_approx(spark, data_dir).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(rows_by_period)
    for grain, start, reading_count, *approx_counts in estimates:
        rows = rows_by_period[grain, start]
        fault_rows = [row for row in rows if row["fault_num"] in (1, 2, 3)]
        assert reading_count == len(rows)
        for approx_count, source_rows in zip(
            approx_counts, (rows, fault_rows), strict=True
        ):
            exact_count = len({row["device_id"] for row in source_rows})
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_approx_device_counts_are_within_tolerance(spark, data_dir):
    assert_device_counts_are_close(spark, data_dir)


def test_approx_device_counts_are_within_tolerance_at_high_cardinality(spark, tmp_path):
    readings = [
        make_reading(n, n % 7200, device_id=n % 30_011, fault_num=n % 5)
        for n in range(60_000)
    ]
    assert_device_counts_are_close(
        spark, write_archive(tmp_path, meter_readings=readings)
    )


def test_voltage_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    zone_by_device = {
        meter["device_id"]: meter["grid_zone"]
        for meter in read_rows(data_dir, "meters")
    }
    voltages_by_zone = defaultdict(list)
    for row in valid_readings(data_dir):
        voltages_by_zone[zone_by_device.get(row["device_id"])].append(row["voltage_v"])

    profiles = voltage_percentiles_approx(spark, data_dir).collect()
    assert len(profiles) == len(voltages_by_zone)
    for zone, reading_count, *estimates in profiles:
        sorted_voltages = sorted(voltages_by_zone[zone])
        assert reading_count == len(sorted_voltages) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            ranks = range(
                bisect_left(sorted_voltages, estimate) + 1,
                bisect_right(sorted_voltages, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * reading_count) for rank in ranks)
                <= 0.01 * reading_count + 1
            )


def test_scatter_sample_is_stratified_by_hour_and_unbiased(spark, data_dir):
    points_by_hour = defaultdict(dict)
    for row in valid_readings(data_dir, "event_time", "temperature_c"):
        point = (row["power_kw"], row["temperature_c"])
        points_by_hour[row["event_time"].hour][row["reading_id"]] = point

    sample = correlation_scatter_sample(spark, data_dir).collect()
    assert len({row.reading_id for row in sample}) == len(sample)
    assert {row.hour for row in sample} == points_by_hour.keys()
    for hour, points in points_by_hour.items():
        hour_sample = [row for row in sample if row.hour == hour]
        assert sorted(row.draw for row in hour_sample) == list(
            range(1, min(200, len(points)) + 1)
        )
        assert {row.population for row in hour_sample} == {len(points)}
        assert all(
            points[row.reading_id] == (row.power_kw, row.temperature_c)
            for row in hour_sample
        )
        powers = [power for power, _ in points.values()]
        bias = statistics.mean(row.power_kw for row in hour_sample) - statistics.mean(
            powers
        )
        assert abs(bias) <= 5 * statistics.pstdev(powers) / math.sqrt(len(hour_sample))


def test_scatter_sample_depends_on_seed_not_row_order(spark, sample_dir, tmp_path):
    readings = read_rows(sample_dir, "meter_readings")
    reordered_archive = write_archive(tmp_path, meter_readings=reversed(readings))
    sample_df = correlation_scatter_sample(spark, sample_dir)
    assert_same_rows(
        collect_rows(correlation_scatter_sample(spark, reordered_archive)),
        collect_rows(sample_df),
    )
    assert (
        not correlation_scatter_sample(spark, sample_dir, seed=1)
        .exceptAll(sample_df)
        .isEmpty()
    )
