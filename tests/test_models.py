"""Tests that models beat a constant baseline on held-out readings and do not leak future data."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from tests.support.archives import (
    HOUR,
    group_by_device,
    read_rows,
    make_reading,
    valid_readings,
    write_archive,
)
from tests.support.results import assert_same_rows, collect_by_key, collect_rows
from voltlake.plans.models.fault_risk import fault_risk_model
from voltlake.plans.models.forecasts import demand_forecast, price_forecast
from voltlake.plans.models.patterns import SHARES, consumption_pattern_clusters
from voltlake.plans.models.price_formula import price_model_fit

CUTOFF = datetime(2024, 3, 8)
# (forecast job, target column, key columns, prediction bounds, max ratio of MAE to baseline MAE)
FORECASTS = {
    "demand": (demand_forecast, "power_kw", ["device_id"], (0, 500), 0.8),
    "price": (price_forecast, "price_gbp", [], (0.06, 0.35), 0.7),
}


def copy_with_perturbed_measurements(start_time, source_dir, folder):
    """Copy the readings to a new archive, perturbing valid ones at or after ``start_time``."""
    readings = read_rows(source_dir, "meter_readings")
    valid_ids = {
        row["reading_id"]
        for row in valid_readings(source_dir, "event_time", "price_gbp")
    }
    for row in readings:
        if row["reading_id"] in valid_ids and row["event_time"] >= start_time:
            row.update(power_kw=499.0, price_gbp=0.34, current_a=999.0)
            row["fault_num"] = {0: 3, 3: 0}.get(row["fault_num"], row["fault_num"])
    return write_archive(folder, meter_readings=readings)


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_covers_held_out_hours_and_beats_mean_baseline(spark, data_dir, name):
    forecast, target_col, keys, (low, high), max_error_ratio = FORECASTS[name]
    training, held_out = [], defaultdict(list)
    for row in valid_readings(data_dir, "event_time", target_col, *keys):
        hour = row["event_time"].replace(minute=0, second=0, microsecond=0)
        values = training if hour < CUTOFF else held_out[*map(row.get, keys), hour]
        values.append(row[target_col])

    rows = forecast(spark, data_dir).collect()
    assert sorted(row[:-2] for row in rows) == sorted(held_out)
    for *key, actual, predicted in rows:
        assert actual == pytest.approx(fmean(held_out[tuple(key)]))
        assert low <= predicted <= high
    if len(training) >= 5000:
        baseline = fmean(training)
        mae = fmean(abs(actual - predicted) for *_, actual, predicted in rows)
        assert mae <= max_error_ratio * fmean(abs(row[-2] - baseline) for row in rows)


@pytest.mark.parametrize("name", FORECASTS)
def test_held_out_measurements_do_not_leak_into_forecast(
    spark, sample_dir, tmp_path, name
):
    forecast, target_col, *_ = FORECASTS[name]
    original_df = forecast(spark, sample_dir).drop(f"actual_{target_col}")
    perturbed_df = forecast(
        spark, copy_with_perturbed_measurements(CUTOFF, sample_dir, tmp_path)
    ).drop(f"actual_{target_col}")
    assert_same_rows(collect_rows(perturbed_df), collect_rows(original_df))


def test_models_return_predictions_without_training_data(spark, tmp_path):
    readings = [
        make_reading(n, 7 * 24 * HOUR + n, price_gbp=0.2, fault_num=0) for n in range(2)
    ]
    archive = write_archive(tmp_path, meter_readings=readings)
    for model in (demand_forecast, price_forecast, fault_risk_model):
        (row,) = model(spark, archive).collect()
        assert row[-1] is not None


def test_fault_risk_model_meets_minimum_auc(spark, data_dir):
    readings = valid_readings(data_dir, "device_id", "event_time")
    labelled = [row for row in readings if row["fault_num"] in range(4)]
    examples = [
        (row, next_row["fault_num"] > 0)
        for series in group_by_device(labelled, "event_time", "reading_id")
        for row, next_row in pairwise(series)
        if next_row["event_time"] - row["event_time"] <= timedelta(seconds=60)
    ]
    held_out = {
        row["reading_id"]: label
        for row, label in examples
        if row["event_time"] >= CUTOFF
    }

    result_df = fault_risk_model(spark, data_dir)
    assert collect_by_key(result_df, "reading_id", "next_is_fault") == held_out
    scores_pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns)
    assert scores_pdf["risk"].between(0, 1).all()
    if len(examples) - len(held_out) >= 5000:
        positive_ranks = scores_pdf["risk"].rank()[scores_pdf["next_is_fault"]]
        auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(scores_pdf) - len(positive_ranks)
        )
        assert auc >= 0.75


def test_future_readings_do_not_leak_into_fault_risk(spark, sample_dir, tmp_path):
    perturbation_start = CUTOFF + timedelta(days=1)
    readings = valid_readings(sample_dir, "event_time")
    earlier_ids = {
        row["reading_id"] for row in readings if row["event_time"] < perturbation_start
    }
    original_risks, perturbed_risks = (
        {row.reading_id: row.risk for row in fault_risk_model(spark, archive).collect()}
        for archive in (
            sample_dir,
            copy_with_perturbed_measurements(perturbation_start, sample_dir, tmp_path),
        )
    )
    assert original_risks != perturbed_risks and earlier_ids & original_risks.keys()
    assert all(
        perturbed_risks[key] == original_risks[key]
        for key in earlier_ids & original_risks.keys()
    )


def test_price_fit_matches_numpy_least_squares(spark, data_dir):
    readings = valid_readings(
        data_dir, "event_time", "solar_kw", "wind_kw", "price_gbp"
    )
    (fit,) = price_model_fit(spark, data_dir).collect()
    if not readings:
        assert fit == (0, *[None] * 5)
        return
    pdf = pd.DataFrame(readings)
    demand = pdf["power_kw"] / 400
    renewable = (pdf["solar_kw"] + pdf["wind_kw"]) / 250
    is_peak = pdf["event_time"].dt.hour.between(17, 22)
    design_matrix = np.column_stack([np.ones(len(pdf)), demand, renewable, is_peak])
    coefficients, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix, pdf["price_gbp"]
    )
    expected = [len(pdf), *coefficients, np.sqrt(squared_error / len(pdf))]
    assert list(fit) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("defect", ["never at peak", "solar follows demand"])
def test_rank_deficient_price_fit_returns_null_coefficients(spark, tmp_path, defect):
    readings = [
        make_reading(
            n,
            n if defect == "never at peak" else n * HOUR,
            power_kw=1.1 * n,
            solar_kw=0.7 * n if defect == "solar follows demand" else float(n % 3),
            wind_kw=5.0,
            price_gbp=0.1 + n % 4 / 100,
        )
        for n in range(30)
    ]
    archive = write_archive(tmp_path, meter_readings=readings)
    assert price_model_fit(spark, archive).collect() == [(30, *[None] * 5)]


def test_clustering_assigns_each_device_to_nearest_centroid(spark, data_dir):
    power_by_day_quarter = defaultdict(lambda: ([], [], [], []))
    for row in valid_readings(data_dir, "device_id", "event_time"):
        power_by_day_quarter[row["device_id"]][row["event_time"].hour // 6].append(
            row["power_kw"]
        )
    means = {
        key: np.array([*map(fmean, quarters)])
        for key, quarters in power_by_day_quarter.items()
        if all(quarters)
    }
    shares = {key: mean / mean.sum() for key, mean in means.items() if mean.sum() > 0}

    rows = consumption_pattern_clusters(spark, data_dir).collect()
    assert sorted(row.device_id for row in rows) == sorted(shares)
    if not rows:
        return
    points = np.array([[row[name] for name in SHARES] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert points == pytest.approx(np.array([shares[row.device_id] for row in rows]))
    assert set(clusters) == {0, 1, 2, 3}

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    assert (
        np.square(assigned_distances).sum()
        <= 0.5 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("shapes", [1, 3])
def test_cluster_count_is_capped_at_distinct_load_profiles(spark, tmp_path, shapes):
    readings = [
        make_reading(
            0,
            quarter * 6 * HOUR,
            device_id=device,
            power_kw=8.0 + quarter * (device % shapes),
        )
        for device in range(9)
        for quarter in range(4)
    ]
    result_df = consumption_pattern_clusters(
        spark, write_archive(tmp_path, meter_readings=readings)
    )
    assert set(collect_by_key(result_df, "device_id", "cluster").values()) == set(
        range(shapes)
    )
