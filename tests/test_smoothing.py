"""Exponential smoothing by prefix scan matches the sequential recurrence."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.archives import (
    append_rows,
    complete,
    group_by_device,
    read_rows,
    write_archive,
)
from tests.support.failures import delete_last_checkpoint_commits
from tests.support.results import assert_same_rows, collect_rows
from voltlake.functions.signals import UNBOUNDED
from voltlake.operators.step_scan import compose_prefixes
from voltlake.plans.physics.pricing import dynamic_price_replay
from voltlake.plans.physics.signals import sensor_smoothing, sensor_smoothing_stream
from voltlake.session import overridden

# Per signal: (inertia, initial value, lower bound, upper bound).
SIGNALS = {
    "solar_kw": (0.6, 0.0, 0.0, 300.0),
    "temperature_c": (0.85, 24.0, -math.inf, math.inf),
    "humidity_pct": (0.8, 60.0, 25.0, 98.0),
    "price_gbp": (0.85, 0.12, 0.06, 0.35),
}
STEP_STRATEGY = st.tuples(
    st.sampled_from([0.0, 0.6, 0.85, 1.0]),
    st.floats(-100, 100),
    st.sampled_from([UNBOUNDED, (0.0, 30.0), (25.0, 98.0)]),
    st.booleans(),
)


@pytest.fixture
def short_batches(spark):
    """Use small Arrow batches so that devices and slices span batch boundaries."""
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        yield


def walk(values, inertia, average, low=-math.inf, high=math.inf):
    averages = []
    for value in values:
        if value is not None:
            average = min(max(inertia * average + (1 - inertia) * value, low), high)
        averages.append(average)
    return averages


def expected_final_states(samples):
    return [
        {
            "device_id": series[0]["device_id"],
            "samples": len(series),
            "last_sample_id": series[-1]["sample_id"],
            **{
                f"smooth_{name}": walk([row[name] for row in series], *params)[-1]
                for name, params in SIGNALS.items()
            },
        }
        for series in group_by_device(samples, "received_at", "sample_id")
    ]


@settings(database=None, deadline=None)
@given(st.lists(STEP_STRATEGY, min_size=1, max_size=40), st.floats(-100, 100))
def test_compose_prefixes_matches_sequential_steps(steps, initial):
    columns = np.array(
        [(scale, shift, *bounds, is_reset) for scale, shift, bounds, is_reset in steps]
    ).T
    value = initial
    for (scale, shift, bounds, is_reset), prefix in zip(
        steps, compose_prefixes(columns).T
    ):
        value = np.clip(scale * (initial if is_reset else value) + shift, *bounds)
        assert np.clip(prefix[0] * initial + prefix[1], *prefix[2:4]) == pytest.approx(
            value, abs=1e-9
        )


@pytest.mark.usefixtures("short_batches")
def test_sensor_smoothing(spark, data_dir):
    samples = complete(read_rows(data_dir, "sensor_samples"), "sampled_at")
    expected = []
    for series in group_by_device(samples, "sampled_at", "sample_id"):
        rows = [
            {"sample_id": row["sample_id"], "device_id": row["device_id"]}
            for row in series
        ]
        for name, (inertia, initial, *_) in SIGNALS.items():
            for row, average in zip(
                rows, walk([row[name] for row in series], inertia, initial)
            ):
                row[f"smooth_{name}"] = average
        expected += rows
    assert_same_rows(collect_rows(sensor_smoothing(spark, data_dir)), expected)


def test_dynamic_price_replay(spark, data_dir):
    def compute_target_price(row):
        power_kw = row["voltage_v"] * row["current_a"] * row["power_factor"] / 1000
        peak_surcharge = 0.04 if 17 <= row["sampled_at"].hour <= 22 else 0
        return (
            0.11
            + 0.08 * power_kw / 400
            - 0.06 * (row["solar_kw"] + row["wind_kw"]) / 250
            + peak_surcharge
        )

    required_columns = (
        "sampled_at",
        "voltage_v",
        "current_a",
        "power_factor",
        "solar_kw",
        "wind_kw",
    )
    samples = complete(read_rows(data_dir, "sensor_samples"), *required_columns)
    expected = [
        {
            "sample_id": row["sample_id"],
            "device_id": row["device_id"],
            "target_price_gbp": compute_target_price(row),
            "tariff_gbp": tariff,
        }
        for series in group_by_device(samples, "sampled_at", "sample_id")
        for row, tariff in zip(
            series, walk(map(compute_target_price, series), *SIGNALS["price_gbp"])
        )
    ]
    assert_same_rows(collect_rows(dynamic_price_replay(spark, data_dir)), expected)


def test_sensor_smoothing_stream(spark, data_dir):
    expected = expected_final_states(read_rows(data_dir, "sensor_samples"))
    assert_same_rows(collect_rows(sensor_smoothing_stream(spark, data_dir)), expected)


def test_smoothing_state_survives_crash_and_duplicates_across_batches(
    spark, awkward_dir, tmp_path, warehouse
):
    samples = read_rows(awkward_dir, "sensor_samples")
    samples.sort(key=lambda row: (row["received_at"], row["sample_id"]))
    midpoint = len(samples) // 2
    archive = write_archive(tmp_path, sensor_samples=samples[: midpoint + 1])
    sensor_smoothing_stream(spark, archive, warehouse.root)

    delete_last_checkpoint_commits(warehouse.root)
    append_rows(archive, "sensor_samples", samples[midpoint:])
    states = sensor_smoothing_stream(spark, archive, warehouse.root)
    assert_same_rows(collect_rows(states), expected_final_states(samples))
