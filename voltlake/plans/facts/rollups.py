"""Rollups of the archived readings at network, zone and device level."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltlake.functions.clock import in_range, window_start
from voltlake.functions.common import all_not_null
from voltlake.operators.facts import (
    metric_aggregates,
    build_minute_facts,
    build_zone_facts,
)
from voltlake.operators.versions import EFFECTIVE_DATE, join_as_of_minute
from voltlake.schemas import FACT_METRICS, MINUTE
from voltlake.sinks.layers import LOCATION_FACTS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.archive import read_table
from voltlake.sources.feeds import read_readings, valid_readings

# Default foreign key for network-wide facts, which have no single location or price version.
PLACEHOLDER_KEY = "1"

BACKFILLED_FACTS = replace(
    LOCATION_FACTS,
    defaults=LOCATION_FACTS.defaults
    | dict.fromkeys(["location_id", "price_id"], PLACEHOLDER_KEY),
)


def minute_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Backfill the network-wide minute facts from the archive, including invalid readings.

    The fact table is partitioned by day. A run overwrites only the partitions that have archived
    readings between ``start`` (inclusive) and ``end`` (exclusive).
    """
    facts = build_minute_facts(
        read_readings(spark, data_dir).where(in_range("event_time", start, end))
    )
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    warehouse.recover(BACKFILLED_FACTS)
    warehouse.replace(BACKFILLED_FACTS, facts)
    stored = warehouse.read(BACKFILLED_FACTS)
    return stored.select("time_id", MINUTE, "location_id", "price_id", *FACT_METRICS)


def device_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid readings into fact metrics per device and hour for drill-down."""
    hour_start = window_start("hour", "event_time").alias("hour_start")
    return (
        valid_readings(spark, data_dir)
        .groupBy("device_id", hour_start)
        .agg(*metric_aggregates())
    )


def zone_minute_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute facts per grid zone, with the zone name as of the start of each minute.

    Readings from unknown devices or devices without a zone are grouped under a null zone and name.
    """
    facts = build_zone_facts(
        read_readings(spark, data_dir), read_table(spark, data_dir, "meters")
    )
    changes = read_table(spark, data_dir, "zone_changes").where(
        all_not_null("grid_zone")
    )
    zone_versions = changes.withColumnRenamed("changed_at", EFFECTIVE_DATE)
    enriched = join_as_of_minute(
        facts, zone_versions, ["grid_zone"], MINUTE, "change_id"
    )
    return enriched.select("grid_zone", MINUTE, "version.location_name", *FACT_METRICS)
