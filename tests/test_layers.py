"""Tests for the bronze, silver and gold layers, from the topic to a Parquet or JDBC warehouse."""

import json
from datetime import datetime

import pytest

from tests.support.archives import (
    HOUR,
    append_rows,
    at,
    event,
    make_message,
    write_archive,
)
from tests.support.failures import delete_last_checkpoint_commits
from tests.support.results import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_job_reference_sql,
)
from voltlake.plans.ingest.messages import layer_reconciliation
from voltlake.plans.medallion import chain, streams
from voltlake.plans.medallion.live import live_broker_to_database
from voltlake.schemas import MESSAGES
from voltlake.sinks.layers import (
    MINUTE_FACTS,
    MINUTE_TOTALS,
    PRICE_SNAPSHOTS,
    SILVER,
    TIME_DIMENSION,
)
from voltlake.sources.archive import stream_table
from voltlake.streaming.layers import start_layers
from voltlake.streaming.runner import Runner, stop_all

PRICE_COLUMN = "electricity_price_gbp_per_kwh"


def test_bronze_reserializes_all_decodable_messages(spark, data_dir):
    records = collect_rows(streams.bronze_ingest_stream(spark, data_dir))
    for record in records:
        record.update(json.loads(record.pop("raw_data")))
    assert_same_rows(
        records,
        run_job_reference_sql(data_dir, streams.bronze_ingest_stream, "bronze_records"),
    )


def test_medallion_fanout_writes_expected_silver_and_gold_rows(
    spark, tmp_path, warehouse
):
    messages = [
        event(
            0,
            1.5,
            power_kw=10,
            solar_kw=4,
            fault_num=0,
            temperature_c=20,
            **{PRICE_COLUMN: 0.15}
        ),
        event(1, 60, power_kw=30, **{PRICE_COLUMN: 0.15}),
        event(2, 59.9, power_kw=900, solar_kw=6, fault_num=2, **{PRICE_COLUMN: 0.2}),
        make_message(3, "heartbeat"),
    ]
    archive = write_archive(tmp_path, topic_messages=messages)
    streams.medallion_fanout_stream(spark, archive, warehouse.root)

    silver_df = warehouse.read(SILVER)
    assert collect_by_key(silver_df, "kafka_offset", "event_timestamp") == {
        0: at(1),
        1: at(60),
    }
    processed_timestamps = collect_by_key(
        silver_df, "kafka_offset", "processed_timestamp"
    ).values()
    assert all(timestamp > datetime(2025, 1, 1) for timestamp in processed_timestamps)
    assert sorted(
        warehouse.read(MINUTE_FACTS).select(*MINUTE_TOTALS.columns).collect()
    ) == [
        (202403021200, at(0), 455.0, 2, 10.0, 20.0, 2),
        (202403021201, at(60), 30.0, None, None, None, 1),
    ]
    assert collect_by_key(warehouse.read(TIME_DIMENSION), "minute", "is_weekend") == {
        0: True,
        1: True,
    }
    assert sorted(warehouse.read(PRICE_SNAPSHOTS).collect()) == [
        (0.15, at(0), None, True),
        (0.15, at(60), None, True),
        (0.2, at(0), None, True),
    ]


def test_late_event_updates_minute_fact_in_running_stream(spark, tmp_path, warehouse):
    archive = write_archive(tmp_path, topic_messages=[event(0, 0), event(1, 30 * HOUR)])
    runner = Runner(str(tmp_path / "progress"), continuous=True, interval="0 seconds")
    messages_df = stream_table(spark, archive, MESSAGES)
    (query,) = start_layers(messages_df, warehouse, runner, [MINUTE_FACTS])
    try:
        query.processAllAvailable()
        append_rows(archive, MESSAGES, [event(2, 5, power_kw=150)])
        query.processAllAvailable()
    finally:
        stop_all([query])
    avg_power_by_minute = collect_by_key(
        warehouse.read(MINUTE_FACTS), "aggregated_timestamp", "avg_power_kw"
    )
    assert avg_power_by_minute == {at(0): 100.0, at(30 * HOUR): 50.0}


def test_continuous_runner_defaults_to_ten_second_trigger(warehouse):
    assert Runner.beside(warehouse, continuous=True).trigger == {
        "processingTime": "10 seconds"
    }


def test_bronze_rejects_writes_from_second_stream(spark, tmp_path, warehouse):
    archive = write_archive(tmp_path, topic_messages=[event(0, 0)])
    streams.bronze_ingest_stream(spark, archive, warehouse.root)
    assert streams.silver_validate_stream(spark, archive, warehouse.root).count() == 1
    with pytest.raises(ValueError, match="can't resume"):
        streams.medallion_fanout_stream(spark, archive, warehouse.root)
    assert not spark.streams.active


def test_chained_load_row_counts_reconcile_across_layers(spark, awkward_dir, warehouse):
    chain.medallion_chained_load(spark, awkward_dir, warehouse.root)
    daily_counts = run_job_reference_sql(awkward_dir, layer_reconciliation)
    reasons = [
        row.failed_rules for row in warehouse.read(chain.CHAINED_QUARANTINE).collect()
    ]
    copy_counts = [row.copies for row in warehouse.read(chain.CHAINED_SILVER).collect()]
    assert warehouse.read(chain.CHAINED_BRONZE).count() == sum(
        day["bronze_rows"] for day in daily_counts
    )
    assert (
        len(copy_counts)
        < sum(copy_counts)
        == sum(day["silver_rows"] for day in daily_counts)
    )
    assert all(reasons) and len(reasons) == sum(
        day["rejected_rows"] for day in daily_counts
    )


def test_live_service_populates_all_layers_from_archive_replay(spark, awkward_dir):
    layer_counts_df = live_broker_to_database(spark, awkward_dir)
    assert_matches_job_sql(
        layer_counts_df, streams.medallion_fanout_stream, awkward_dir
    )


def test_live_service_writes_to_database_exactly_once_after_crash(
    spark, awkward_dir, warehouse, database_url
):
    live_broker_to_database(spark, awkward_dir, warehouse.root, jdbc_url=database_url)
    delete_last_checkpoint_commits(warehouse.root)
    layer_counts_df = live_broker_to_database(
        spark, awkward_dir, warehouse.root, jdbc_url=database_url
    )
    assert_matches_job_sql(
        layer_counts_df, streams.medallion_fanout_stream, awkward_dir
    )
