"""Tests for the warehouse output and idempotency of batch loads."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.archives import DAY, at, read_rows, make_reading, write_archive
from tests.support.failures import simulate_interrupted_merge
from tests.support.results import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from voltlake.catalog import discover_jobs
from voltlake.errors import IntegrityError
from voltlake.operators.constraints import Dimension, validate_star_schema
from voltlake.operators.versions import find_version_defects
from voltlake.plans.dimensions import locations, prices
from voltlake.plans.facts import increments, rollups, updates
from voltlake.plans.quality import validation
from voltlake.sinks.parquet import ParquetWarehouse

UPSERT_JOBS = (
    "fact_upsert_merge",
    "location_history_merge",
    "medallion_chained_load",
    "price_snapshot_upsert",
    "star_schema_load",
    "time_dimension_insert_missing",
    "warehouse_integrity_repair",
    "warehouse_refresh_cycle",
)


def read_warehouse_tables(warehouse):
    return {
        table_dir.name: pq.read_table(table_dir, partitioning=None).to_pylist()
        for table_dir in Path(warehouse.root).glob("[!_]*")
    }


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_upsert_job_is_idempotent(spark, awkward_dir, warehouse, name):
    job = discover_jobs()[name]
    job(spark, awkward_dir, warehouse.root)
    before = read_warehouse_tables(warehouse)
    assert_matches_job_sql(job(spark, awkward_dir, warehouse.root), job, awkward_dir)
    after = read_warehouse_tables(warehouse)
    assert after.keys() == before.keys()
    for table, rows in before.items():
        assert_same_rows(after[table], rows)


def test_backfill_overwrites_only_in_range_partitions_with_source_data(
    spark, tmp_path, warehouse
):
    def run_backfill(subdir, readings, **date_range):
        archive = write_archive(tmp_path / subdir, meter_readings=readings)
        facts_df = rollups.minute_fact_backfill(
            spark, archive, warehouse.root, **date_range
        )
        return collect_by_key(facts_df, "aggregated_timestamp", "avg_power_kw")

    run_backfill(
        "first", [make_reading(1, 0), make_reading(2, DAY), make_reading(3, DAY + 60)]
    )
    corrected = [make_reading(4, DAY, power_kw=70.0), make_reading(5, 2 * DAY)]
    assert run_backfill("corrected", corrected, end=date(2024, 3, 4)) == {
        at(0): 50.0,
        at(DAY): 70.0,
    }


def test_incremental_load_is_idempotent_when_load_log_entry_is_lost(
    spark, tmp_path, warehouse, monkeypatch
):
    late_reading = make_reading(3, 5, power_kw=150.0, received_at=at(2 * DAY))
    archive = write_archive(
        tmp_path,
        meter_readings=[make_reading(1, 0), make_reading(2, DAY), late_reading],
    )
    load = increments.incremental_fact_load

    load(spark, archive, warehouse.root, through=date(2024, 3, 3))
    untouched_partition = Path(
        warehouse.path(increments.RUNNING_FACTS), "partition_date=2024-03-03"
    )
    untouched_files = set(untouched_partition.iterdir())
    with monkeypatch.context() as patch:
        patch.setattr(ParquetWarehouse, "upsert", lambda *_: None)
        load(spark, archive, warehouse.root)
    for _ in range(2):
        assert_matches_job_sql(load(spark, archive, warehouse.root), load, archive)

    assert set(untouched_partition.iterdir()) == untouched_files
    load_log = collect_by_key(
        warehouse.read(increments.LOAD_LOG), "load_date", "readings"
    )
    assert load_log == {date(2024, 3, day): 1 for day in (2, 3, 4)}


def test_incremental_load_handles_date_in_julian_gregorian_gap(spark, tmp_path):
    readings = [
        make_reading(1, 0, received_at=datetime(1582, 10, 10)),
        make_reading(2, 5),
    ]
    archive = write_archive(tmp_path, meter_readings=readings)
    load = increments.incremental_fact_load
    assert_matches_job_sql(load(spark, archive), load, archive)


def test_fact_rows_with_null_keys_are_quarantined(spark, awkward_dir, warehouse):
    updates.fact_upsert_merge(spark, awkward_dir, warehouse.root)
    source_rows = read_rows(awkward_dir, "stored_facts") + read_rows(
        awkward_dir, "fact_updates"
    )
    null_key_rows = [
        {"fact_id": None, "update_id": None, **row}
        for row in source_rows
        if None in (row["location_id"], row["aggregated_timestamp"])
    ]
    assert null_key_rows
    assert_same_rows(collect_rows(warehouse.read(updates.UNKEYED_FACTS)), null_key_rows)


def test_new_location_versions_get_unused_surrogate_keys(spark, awkward_dir, warehouse):
    locations.location_history_merge(spark, awkward_dir, warehouse.root)
    zone_by_location = collect_by_key(
        warehouse.read(locations.MERGED_LOCATIONS), "location_id", "grid_zone"
    )
    existing_ids = {
        row["location_id"] for row in read_rows(awkward_dir, "stored_locations")
    }
    assert existing_ids < zone_by_location.keys() and None not in zone_by_location


def test_location_merge_recovers_from_crash_during_table_swap(
    spark, awkward_dir, warehouse
):
    merge = locations.location_history_merge
    merge(spark, awkward_dir, warehouse.root)
    simulate_interrupted_merge(warehouse, locations.MERGED_LOCATIONS)
    assert_matches_job_sql(
        merge(spark, awkward_dir, warehouse.root), merge, awkward_dir
    )


def test_repaired_scd2_histories_have_no_defects(spark, awkward_dir):
    price_versions_df = prices.price_history_repair(spark, awkward_dir)
    assert find_version_defects(price_versions_df, [], "price_id").isEmpty()
    zone_versions_df = locations.location_history_repair(spark, awkward_dir)
    non_null_key_df = zone_versions_df.dropna(subset=["grid_zone", "effective_date"])
    assert find_version_defects(non_null_key_df, ["grid_zone"], "location_id").isEmpty()


def test_accepted_and_quarantined_readings_together_match_source(
    spark, awkward_dir, warehouse
):
    validation.reading_quarantine(spark, awkward_dir, warehouse.root)
    accepted = collect_rows(warehouse.read(validation.ACCEPTED))
    quarantined = collect_rows(
        warehouse.read(validation.QUARANTINE).drop("failed_rules")
    )
    assert_same_rows(accepted + quarantined, read_rows(awkward_dir, "meter_readings"))


def test_reconciliation_detects_missing_reading_masked_by_duplicate(spark):
    source_df = spark.range(3).toDF("reading_id")
    stored_df = source_df.withColumn("reading_id", F.least("reading_id", F.lit(1)))
    with pytest.raises(IntegrityError):
        validation.reconcile_readings(source_df, stored_df)


def test_star_schema_validation_reports_orphan_facts_and_duplicate_keys(spark):
    facts_df = spark.createDataFrame(
        [(1, 7), (1, None), (2, 8)], "minute int, price_id int"
    )
    prices_df = spark.createDataFrame([(7,), (7,)], "price_id int")
    expected_message = (
        "1 facts without their price; 1 repeated fact keys; 1 repeated price keys"
    )
    with pytest.raises(IntegrityError, match=expected_message):
        validate_star_schema(
            facts_df, ["minute"], [Dimension("price", prices_df, "price_id")]
        )
