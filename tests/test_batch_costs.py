"""Tests for micro-batch write amplification and small-file compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.archives import (
    DAY,
    HOUR,
    append_rows,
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
    run_job_reference_sql,
)
from voltlake.catalog import discover_jobs
from voltlake.plans.faults.reports import zone_fault_alert_stream
from voltlake.plans.ingest.messages import quality_metrics_stream
from voltlake.plans.medallion.streams import bronze_ingest_stream
from voltlake.plans.medallion.upkeep import layer_compaction
from voltlake.plans.quality.identity import reading_dedup_stream
from voltlake.sinks.compaction import TableCompactor
from voltlake.sinks.layers import BRONZE
from voltlake.sources.feeds import read_readings
from voltlake.streaming.deduplication import UNIQUE_READINGS
from voltlake.streaming.monitoring import ZONE_ALERTS

STORED_ROWS = 240


def priced_event(number):
    return event(number, number * HOUR, electricity_price_gbp_per_kwh=number / 1000)


def device_sample(number):
    return sample(number, number, device_id=number)


def blackout(number):
    return make_reading(number, number * 60, fault_num=3)


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("name", "table", "row", "most_rows"),
    [
        ("gold_time_dimension_stream", "topic_messages", priced_event, 1),
        ("gold_price_snapshot_stream", "topic_messages", priced_event, 1),
        # The last day's 13 prices and 13 versions, each written to a journal and to its table.
        ("price_history_stream", "topic_messages", priced_event, 52),
        ("zone_fault_alert_stream", "meter_readings", blackout, 1),
        # These two jobs also write a copy of the sample for replay.
        ("sensor_smoothing_stream", "sensor_samples", device_sample, 2),
        ("fault_classification_stream", "sensor_samples", device_sample, 3),
    ],
)
def test_single_row_append_has_bounded_write_amplification(
    spark, tmp_path, warehouse, name, table, row, most_rows
):
    job = discover_jobs()[name]
    archive = write_archive(
        tmp_path / "archive", **{table: map(row, range(STORED_ROWS))}
    )
    job(spark, archive, warehouse.root)
    old_files = list_data_files(warehouse)
    append_rows(archive, table, [row(STORED_ROWS)])
    assert job(spark, archive, warehouse.root).count() == STORED_ROWS + 1
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(warehouse) - old_files
    )
    assert rows_written <= most_rows


def test_deduplication_lookup_prunes_hourly_partitions(spark, tmp_path, warehouse):
    archive = write_archive(
        tmp_path, meter_readings=[make_reading(n, n * HOUR / 2) for n in range(20)]
    )
    reading_dedup_stream(spark, archive, warehouse.root)
    batch_df = read_readings(spark, archive).where("reading_id = 3")
    existing_df = warehouse.look_up(UNIQUE_READINGS, batch_df)
    assert [row.reading_id for row in existing_df.collect()] == [3]
    [file] = (path for path in existing_df.inputFiles() if UNIQUE_READINGS.name in path)
    assert "2024-03-02T13" in file


def test_revisions_are_compacted_and_last_batch_replay_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("voltlake.streaming.revisions.BATCHES_PER_COMPACTION", 4)
    archive = write_archive(tmp_path)
    for i in range(4):
        append_rows(archive, "meter_readings", [make_reading(i, i, fault_num=3)])
        zone_fault_alert_stream(spark, archive, warehouse.root)
    delete_last_checkpoint_commits(warehouse.root)
    alerts_df = zone_fault_alert_stream(spark, archive, warehouse.root)
    assert_matches_job_sql(alerts_df, zone_fault_alert_stream, archive)
    stored_df = warehouse.read(ZONE_ALERTS)
    assert collect_by_key(stored_df, "revision", "blackout_readings") == {2: 3, 3: 4}
    assert len(stored_df.inputFiles()) == 1


def test_latest_ingest_totals_are_read_from_one_directory(spark, tmp_path, warehouse):
    archive = write_archive(tmp_path)
    for i in range(3):
        append_rows(archive, "topic_messages", [event(i, i)])
        totals_df = quality_metrics_stream(spark, archive, warehouse.root)
    assert totals_df.first().messages == 3
    assert len({file.rpartition("/")[0] for file in totals_df.inputFiles()}) == 1


def test_compaction_preserves_rows_and_leaves_one_file_per_day(spark, data_dir):
    daily_stats = collect_rows(layer_compaction(spark, data_dir))
    file_counts = [
        (row.pop("files_before"), row.pop("files_after")) for row in daily_stats
    ]
    assert_same_rows(
        daily_stats,
        run_job_reference_sql(data_dir, layer_compaction, "daily_layer_totals"),
    )
    assert all(before >= after == 1 for before, after in file_counts)
    assert not file_counts or max(file_counts)[0] > 1


def test_stream_replays_and_resumes_after_interrupted_compaction(
    spark, tmp_path, warehouse, monkeypatch
):
    archive = write_archive(tmp_path)

    def ingest_and_get_offsets(*messages):
        append_rows(archive, "topic_messages", messages)
        bronze_df = bronze_ingest_stream(spark, archive, warehouse.root)
        return sorted(row.kafka_offset for row in bronze_df.collect())

    def fail_during_swap(compactor, number, partition, files):
        spark.range(0).write.mode("overwrite").parquet(
            f"{compactor.folder}/{partition}"
        )
        raise OSError("This failure is made up for the test.")

    ingest_and_get_offsets(event(0, 0), event(1, DAY), event(2, 0, timestamp=None))
    ingest_and_get_offsets(event(3, 1), event(4, 2 * DAY), event(5, 0, timestamp=None))
    already_compact_files = set(warehouse.read(BRONZE, ["2024-03-03"]).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(TableCompactor, "_swap", fail_during_swap)
        layer_compaction(spark, archive, warehouse.root, compact_only=True)
    assert warehouse.read(BRONZE).count() == 6

    delete_last_checkpoint_commits(warehouse.root)
    assert ingest_and_get_offsets(event(6, 3 * DAY)) == list(range(7))
    files = set(warehouse.read(BRONZE).inputFiles())
    assert len(files) == 5 and already_compact_files < files
    assert spark.read.parquet(warehouse.path(BRONZE)).count() == 7
