"""Reruns, appended input and out-of-order files cause no data loss or duplicates."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support.archives import (
    DAY,
    append_rows,
    at,
    event,
    make_reading,
    sample,
    write_archive,
)
from tests.support.failures import delete_last_checkpoint_commits
from tests.support.results import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from voltlake.plans.facts.closing import LATE_INPUT, closed_minute_fact_stream
from voltlake.plans.facts.increments import incremental_fact_load
from voltlake.plans.faults.detection import fault_classification_stream
from voltlake.plans.ingest.publishing import telemetry_publish
from voltlake.plans.medallion.live import live_broker_to_database
from voltlake.plans.medallion.recovery import medallion_restart_recovery
from voltlake.plans.medallion.streams import (
    gold_minute_fact_stream,
    medallion_fanout_stream,
)
from voltlake.plans.physics.signals import sensor_smoothing_stream
from voltlake.plans.quality.timeliness import watermark_delay_profile
from voltlake.plans.star.loads import star_dataset_export, star_schema_load
from voltlake.sinks.layers import MINUTE_FACTS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.streaming.layers import summarize_tables
from voltlake.streaming.replay import Replay


def test_closed_minutes_are_independent_of_replay_span_size(
    spark, sample_dir, monkeypatch
):
    expected_dropped = collect_by_key(
        watermark_delay_profile(spark, sample_dir), "delay_seconds", "lost_readings"
    )[5]
    results = []
    for rows_per_core in (10**9, 1_500):
        monkeypatch.setattr(
            "voltlake.streaming.replay.SPAN_ROWS_PER_CORE", rows_per_core
        )
        warehouse = ParquetWarehouse(spark)
        results.append(
            collect_rows(closed_minute_fact_stream(spark, sample_dir, warehouse.root))
        )
        assert (
            warehouse.read(LATE_INPUT).first().dropped_readings == expected_dropped > 0
        )
    assert_same_rows(*results)


def test_pre_epoch_window_closes_and_watermark_survives_restart(
    spark, tmp_path, warehouse
):
    pre_epoch_reading = make_reading(
        1, 0, event_time=datetime(1969, 12, 31, 23, 59, 58)
    )
    archive = write_archive(
        tmp_path,
        meter_readings=[pre_epoch_reading, make_reading(2, 1), make_reading(3, 70)],
    )
    closed_minute_fact_stream(spark, archive, warehouse.root)
    new_readings = [
        make_reading(4, 30, received_at=at(80)),
        make_reading(5, 90),
        make_reading(6, 200),
    ]
    append_rows(archive, "meter_readings", new_readings)
    facts = closed_minute_fact_stream(spark, archive, warehouse.root)
    expected_counts = {196912312359: 1, 202403021200: 1, 202403021201: 2}
    assert collect_by_key(facts, "time_id", "event_count") == expected_counts


def test_arrival_time_outlier_does_not_skew_replay_spans(tmp_path, warehouse):
    readings = [make_reading(n, n) for n in range(1, 1000)]
    readings.append(make_reading(0, 0, received_at=datetime(1970, 1, 1)))
    archive = write_archive(tmp_path, meter_readings=readings)
    replay = Replay(warehouse, "log", archive, "meter_readings", min_spans=5)
    released_counts = []
    while replay.release_next():
        released_counts.append(replay.released().count())
    assert released_counts == pytest.approx([200, 400, 600, 800, 1000], abs=2)


def test_incremental_load_reprocesses_days_with_new_rows(spark, tmp_path, warehouse):
    archive = write_archive(
        tmp_path, meter_readings=[make_reading(1, 0), make_reading(2, DAY)]
    )
    incremental_fact_load(spark, archive, warehouse.root)
    append_rows(
        archive,
        "meter_readings",
        [make_reading(3, 5, power_kw=80.0), make_reading(4, 60)],
    )
    facts = incremental_fact_load(spark, archive, warehouse.root)
    assert_matches_job_sql(facts, incremental_fact_load, archive)
    power_by_minute = collect_by_key(
        warehouse.read(MINUTE_FACTS), "aggregated_timestamp", "avg_power_kw"
    )
    assert power_by_minute == {at(0): 65.0, at(60): 50.0, at(DAY): 50.0}


def test_out_of_order_samples_are_smoothed_in_order(spark, tmp_path, warehouse):
    samples = [sample(n, n, solar_kw=10.0 * n, device_id=None) for n in (1, 2, 3, 4)]
    other_device_sample = sample(9, 9, solar_kw=10.0)
    archive = write_archive(
        tmp_path, sensor_samples=[*samples[::2], other_device_sample]
    )
    sensor_smoothing_stream(spark, archive, warehouse.root)
    append_rows(archive, "sensor_samples", samples[1::2])
    states = sensor_smoothing_stream(spark, archive, warehouse.root)
    assert collect_by_key(states, "device_id", "samples") == {None: 4, 1: 1}
    # The moving average starts at 0; its intermediate values are 4, 10.4 and 18.24.
    assert collect_by_key(states, "device_id", "smooth_solar_kw") == pytest.approx(
        {None: 26.944, 1: 4.0}
    )


def test_out_of_order_samples_reclassify_device_faults(spark, tmp_path, warehouse):
    initial_samples = [
        sample(1, 0),
        sample(3, 10),
        sample(4, 30),
        sample(9, 9, device_id=2),
    ]
    archive = write_archive(tmp_path, sensor_samples=initial_samples)
    fault_classification_stream(spark, archive, warehouse.root)
    append_rows(
        archive, "sensor_samples", [sample(2, 20, received_at=at(5), current_a=50.0)]
    )
    for _ in range(2):
        classifications = fault_classification_stream(spark, archive, warehouse.root)
        assert collect_by_key(classifications, "sample_id", "fault_num") == {
            1: 0,
            2: 3,
            4: 3,
            9: 0,
        }
        delete_last_checkpoint_commits(warehouse.root)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (medallion_fanout_stream, live_broker_to_database),
        (gold_minute_fact_stream, medallion_restart_recovery),
    ],
)
def test_resuming_from_different_source_fails_before_writing(
    spark, tmp_path, warehouse, first, second
):
    archive = write_archive(tmp_path, topic_messages=[event(0, 0), event(1, 1)])
    first(spark, archive, warehouse.root)
    summary_before = collect_rows(summarize_tables(warehouse))
    with pytest.raises(ValueError, match="can't resume from"):
        second(spark, archive, warehouse.root)
    first(spark, f"file://{archive}/", warehouse.root)
    assert (
        collect_rows(summarize_tables(warehouse)) == summary_before
        and not spark.streams.active
    )
    assert warehouse.read(MINUTE_FACTS).first().event_count == 2


def test_full_load_overwrites_previous_load(spark, tmp_path, warehouse):
    for name, time in (("first", None), ("corrected", at(DAY))):
        facts = [{"fact_id": 1, "aggregated_timestamp": time}]
        readings = [make_reading(1, 0, event_time=time or at(0), price_gbp=0.1)]
        archive = write_archive(
            tmp_path / name, stored_facts=facts, meter_readings=readings
        )
        exported = star_dataset_export(spark, archive, warehouse.root)
        loaded = star_schema_load(spark, archive, warehouse.root)
    assert collect_by_key(exported, "fact_id", "aggregated_timestamp") == {1: at(DAY)}
    assert collect_by_key(loaded, "aggregated_timestamp", "price_value") == {
        at(DAY): 0.1
    }


def test_republishing_does_not_duplicate_messages(spark, tmp_path, warehouse):
    archive = write_archive(tmp_path, sensor_samples=[sample(1, 0), sample(2, 5)])
    for _ in range(2):
        telemetry_publish(spark, archive, warehouse.root)
    files = Path(warehouse.root).glob("outgoing/*/part-*")
    assert (
        sum(len(file.read_text(encoding="utf-8").splitlines()) for file in files) == 2
    )
