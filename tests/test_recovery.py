"""Streaming jobs produce the same tables regardless of batch boundaries and failure points."""

from itertools import islice

import pytest

from tests.support.archives import (
    append_rows,
    at,
    event,
    read_rows,
    make_reading,
    valid_readings,
    write_archive,
)
from tests.support.failures import delete_last_checkpoint_commits
from tests.support.results import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_job_reference_sql,
)
from voltlake.catalog import discover_jobs
from voltlake.plans.dimensions.prices import price_history_stream
from voltlake.plans.facts.closing import LATE_INPUT, closed_minute_fact_stream
from voltlake.sources.archive import stream_table
from voltlake.streaming.minutes import CLOSED_MINUTES, start_closed_minutes
from voltlake.streaming.replay import Replay
from voltlake.streaming.runner import Runner

# Maps each streaming job that has reference SQL to its source table.
STREAMED_TABLES = {
    "silver_validate_stream": "topic_messages",
    "gold_minute_fact_stream": "topic_messages",
    "medallion_fanout_stream": "topic_messages",
    "reading_ingest_stream": "topic_messages",
    "price_history_stream": "topic_messages",
    "quality_metrics_stream": "topic_messages",
    "topic_to_dashboard_stream": "topic_messages",
    "bronze_json_profile": "topic_messages",
    "hourly_trend_stream": "meter_readings",
    "zone_fault_alert_stream": "meter_readings",
    "fault_classification_stream": "sensor_samples",
}


def run_with_crash_and_restart(spark, job, table, source_dir, folder, warehouse):
    """Run the job on the first half of the input, simulate a crash, append the rest and restart."""
    rows = read_rows(source_dir, table)
    rows.sort(key=lambda row: (row["received_at"], row.get("sample_id", 0)))
    midpoint = len(rows) // 2
    lookup_tables = {
        name: read_rows(source_dir, name) for name in ("meters", "stored_locations")
    }
    archive = write_archive(folder, **lookup_tables, **{table: rows[:midpoint]})
    job(spark, archive, warehouse.root)
    delete_last_checkpoint_commits(warehouse.root)
    append_rows(archive, table, rows[midpoint:])
    return job(spark, archive, warehouse.root)


def test_deduplicates_across_restart(spark, data_dir, tmp_path, warehouse):
    job = discover_jobs()["reading_dedup_stream"]
    result = run_with_crash_and_restart(
        spark, job, "meter_readings", data_dir, tmp_path, warehouse
    )
    stored_rows = result.collect()
    columns = result.columns
    candidates = {
        tuple(map(row.get, columns)) for row in valid_readings(data_dir, "event_time")
    }
    keys = {candidate[:2] for candidate in candidates}
    assert len(stored_rows) == len(keys) and {row[:2] for row in stored_rows} == keys
    assert set(stored_rows) <= candidates


def test_late_events_split_and_merge_price_versions(spark, tmp_path, warehouse):
    archive = write_archive(tmp_path)

    def ingest_and_get_history(*prices):
        events = [
            event(time, time, electricity_price_gbp_per_kwh=price)
            for time, price in prices
        ]
        append_rows(archive, "topic_messages", events)
        return sorted(price_history_stream(spark, archive, warehouse.root).collect())

    assert ingest_and_get_history((0, 0.1), (120, 0.1)) == [(at(0), 0.1, None, True)]
    assert ingest_and_get_history((61, 0.2)) == [
        (at(0), 0.1, at(60), False),
        (at(60), 0.2, at(120), False),
        (at(120), 0.1, None, True),
    ]
    assert ingest_and_get_history((62, 0.1), (60, 0.3)) == [(at(0), 0.1, None, True)]


def test_closed_window_is_written_and_evicted_from_state(spark, tmp_path, warehouse):
    archive = write_archive(tmp_path)

    def ingest_and_get_counts(*times):
        append_rows(
            archive, "meter_readings", [make_reading(0, time) for time in times]
        )
        readings = stream_table(spark, archive, "meter_readings")
        query = start_closed_minutes(readings, warehouse, Runner.beside(warehouse))
        query.awaitTermination()
        event_counts = collect_by_key(
            warehouse.read(CLOSED_MINUTES), "aggregated_timestamp", "event_count"
        )
        return event_counts, query.lastProgress.stateOperators[0].numRowsTotal

    assert ingest_and_get_counts(1, 64.999) == ({}, 2)
    assert ingest_and_get_counts(59, 65) == ({at(0): 2}, 1)
    delete_last_checkpoint_commits(warehouse.root)
    assert ingest_and_get_counts(30, 125) == ({at(0): 2, at(60): 2}, 1)


def test_closed_minutes_drop_only_late_readings_and_report_them(
    spark, data_dir, warehouse
):
    facts = collect_rows(closed_minute_fact_stream(spark, data_dir, warehouse.root))
    minutes = run_job_reference_sql(
        data_dir, closed_minute_fact_stream, "closed_minutes_with_lateness"
    )
    late_counts = {minute["time_id"]: minute.pop("late") for minute in minutes}
    event_counts = {fact["time_id"]: fact["event_count"] for fact in facts}

    assert len(event_counts) == len(facts) and event_counts.keys() <= late_counts.keys()
    assert_same_rows(
        [fact for fact in facts if not late_counts[fact["time_id"]]],
        [minute for minute in minutes if not late_counts[minute["time_id"]]],
    )
    for minute in minutes:
        dropped = minute["event_count"] - event_counts.get(minute["time_id"], 0)
        assert 0 <= dropped <= late_counts[minute["time_id"]]
    total = sum(minute["event_count"] for minute in minutes)
    assert warehouse.read(LATE_INPUT).collect() == [
        (total, total - sum(event_counts.values()))
    ]


def test_continuous_replay_preserves_arrival_order_as_archive_grows(
    tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("voltlake.streaming.replay.CHECKPOINT_SECONDS", 0)
    archive = write_archive(
        tmp_path, meter_readings=[make_reading(2, 100), make_reading(1, 0)]
    )
    steps = Replay(warehouse, "log", archive, "meter_readings").steps(continuous=True)
    append_rows(archive, "meter_readings", [make_reading(3, 100)])
    batches = []

    def record_batch(batch_df, _):
        batches.append([row.reading_id for row in batch_df.collect()])

    for readings in islice(steps, 3):
        Runner.beside(warehouse).start("log", readings, record_batch).awaitTermination()
    assert batches == [[1], [2], [3]]
