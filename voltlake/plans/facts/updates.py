"""Jobs that merge corrections and backfills into the stored fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.filesystem import Location
from voltlake.functions.common import all_not_null
from voltlake.operators.facts import build_minute_facts
from voltlake.operators.joins import union_all
from voltlake.operators.ranking import last_per_key
from voltlake.operators.upserts import merge_action, overlay
from voltlake.plans.dashboard.tiles import dashboard_refresh, is_alert
from voltlake.plans.facts.rollups import BACKFILLED_FACTS
from voltlake.schemas import FACT_METRICS, MINUTE, SCHEMAS
from voltlake.session import materialize
from voltlake.sinks.layers import LOCATION_FACTS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import read_table, table_path
from voltlake.sources.feeds import read_readings
from voltlake.sources.star import DIMENSION_TABLES

KEY = LOCATION_FACTS.key

UNKEYED_FACTS = Table(
    "fact_rows_without_key", {**SCHEMAS["stored_facts"], "update_id": "bigint"}
)
STAGE_TOTALS = Table(
    "refresh_stage_totals",
    {
        "stage": "string",
        "fact_date": "date",
        "fact_rows": "bigint",
        "avg_power_kw": "double",
        "total_solar_generated": "double",
        "max_fault_num": "int",
        "event_count": "bigint",
        "alert": "boolean",
    },
    key=("stage", "fact_date"),
)


def fact_upsert_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the pending fact rows by location and minute, keeping the highest ``update_id``.

    A warehouse without facts is first seeded from the archived star schema, keeping the highest
    ``fact_id`` per key. Only daily partitions with updates are rewritten. Rows from either source
    with a null key column are quarantined in a separate table.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    if warehouse.is_empty(LOCATION_FACTS):
        _copy_dimensions(warehouse, data_dir)
    warehouse.seed(LOCATION_FACTS, _read_archived_facts(spark, data_dir))
    apply_corrections(warehouse, data_dir)

    action = merge_action("fact_id", "update_id").alias("action")
    merged = warehouse.read(LOCATION_FACTS).where(all_not_null(*KEY))
    return merged.select(*KEY, "fact_id", "time_id", "price_id", *FACT_METRICS, action)


def warehouse_refresh_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load, correct and backfill the fact table, and refresh the dashboard after each stage.

    Returns the table's daily totals after each stage. The first stage overwrites the whole table,
    so a rerun goes through the same states.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    stages = {
        "loaded": load_archive,
        "corrected": apply_corrections,
        "backfilled": add_backfill,
    }
    totals = []
    for name, run_stage in stages.items():
        run_stage(warehouse, data_dir)
        dashboard_refresh(spark, warehouse.root, warehouse.root)
        totals.append(
            materialize(
                _compute_daily_totals(warehouse).withColumn("stage", F.lit(name))
            )
        )
    return warehouse.store(STAGE_TOTALS, union_all(totals))


def load_archive(warehouse: ParquetWarehouse, data_dir: str) -> None:
    """Reload the star schema from the archive, dropping null-key and duplicate facts."""
    _copy_dimensions(warehouse, data_dir)
    warehouse.store(LOCATION_FACTS, _read_archived_facts(warehouse.spark, data_dir))


def apply_corrections(warehouse: ParquetWarehouse, data_dir: str) -> None:
    """Merge the pending updates, and quarantine updates and archived facts with null keys."""
    facts = read_table(warehouse.spark, data_dir, "stored_facts")
    updates = read_table(warehouse.spark, data_dir, "fact_updates")
    null_key_rows = facts.unionByName(updates, allowMissingColumns=True).where(
        ~all_not_null(*KEY)
    )
    warehouse.replace(UNKEYED_FACTS, null_key_rows)
    warehouse.merge(LOCATION_FACTS, updates.where(all_not_null(*KEY)), _upsert_latest)


def add_backfill(warehouse: ParquetWarehouse, data_dir: str) -> None:
    """Upsert a network-wide fact for each minute with readings, using the placeholder location."""
    warehouse.upsert(
        BACKFILLED_FACTS, build_minute_facts(read_readings(warehouse.spark, data_dir))
    )


def _read_archived_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed_facts = read_table(spark, data_dir, "stored_facts").where(all_not_null(*KEY))
    return last_per_key(keyed_facts, KEY, ["fact_id"])


def _copy_dimensions(warehouse: ParquetWarehouse, data_dir: str) -> None:
    """Copy any dimension tables found in the archive, since the archived facts reference them."""
    for name, table in DIMENSION_TABLES.items():
        if Location(warehouse.spark, table_path(data_dir, name)).exists():
            write = warehouse.insert_missing if table.per_load else warehouse.store
            write(table, read_table(warehouse.spark, data_dir, name))


def _upsert_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per key, leaving stored rows with a null key unchanged.

    Other loads write facts without a location, which no update can match.
    """
    has_key = all_not_null(*KEY)
    merged = overlay(
        stored.where(has_key), updates, KEY, ["fact_id", "grid_zone"], "update_id"
    )
    return merged.unionByName(stored.where(~has_key))


def _compute_daily_totals(warehouse: ParquetWarehouse) -> DataFrame:
    facts_by_date = warehouse.read(LOCATION_FACTS).groupBy(
        F.to_date(MINUTE).alias("fact_date")
    )
    return facts_by_date.agg(
        F.count("*").alias("fact_rows"),
        F.avg("avg_power_kw").alias("avg_power_kw"),
        F.sum("total_solar_generated").alias("total_solar_generated"),
        F.max("max_fault_num").alias("max_fault_num"),
        F.sum("event_count").alias("event_count"),
    ).withColumn("alert", is_alert())
