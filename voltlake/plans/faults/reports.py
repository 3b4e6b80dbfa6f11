"""Summaries of device-reported faults."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import in_range, seconds, window_start
from voltlake.functions.common import all_not_null, percentage
from voltlake.functions.faults import NORMAL, fault_label, has_known_fault_class
from voltlake.operators.lookups import latest, previous
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.archive import read_table, stream_table
from voltlake.sources.feeds import read_readings, build_reading_timeline
from voltlake.streaming.monitoring import ZONE_ALERTS, start_zone_alerts
from voltlake.streaming.revisions import RevisionStore
from voltlake.streaming.runner import Runner

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def fault_heatmap(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Aggregate reported faults by day of week and hour, returning all 168 cells even if empty."""
    readings = read_readings(spark, data_dir, "fault_num").where(
        in_range("event_time", start, end)
    )
    hourly_stats = readings.groupBy(
        window_start("hour", "event_time").alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("fault_num") > NORMAL).alias("fault_readings"),
        F.max("fault_num").alias("max_fault_num"),
        F.sum("fault_num").alias("fault_sum"),
    )
    cell_stats = hourly_stats.groupBy(
        F.dayofweek("hour_start").alias("day_of_week"),
        F.hour("hour_start").alias("hour"),
    ).agg(
        F.sum("readings").alias("readings"),
        F.sum("fault_readings").alias("fault_readings"),
        F.max("max_fault_num").alias("max_fault_num"),
        (F.sum("fault_sum") / F.sum("readings")).alias("avg_fault_num"),
    )
    all_cells = spark.range(DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1).select(
        (F.col("id") / HOURS_PER_DAY + 1).cast("int").alias("day_of_week"),
        (F.col("id") % HOURS_PER_DAY).cast("int").alias("hour"),
    )
    return all_cells.join(cell_stats, all_cells.columns, "left").fillna(
        0, ["readings", "fault_readings"]
    )


def fault_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per reported fault number and label, and flag the standard pairs."""
    readings = read_readings(spark, data_dir)
    class_counts = readings.groupBy("fault_num", "fault_indicator").agg(
        F.count("*").alias("readings"), F.count_distinct("device_id").alias("devices")
    )
    is_standard = F.col("fault_indicator") == fault_label(F.col("fault_num"))
    return class_counts.withColumns(
        {
            "share_pct": percentage(
                F.col("readings"), readings.select(F.count("*")).scalar()
            ),
            "is_standard": F.coalesce(is_standard, F.lit(False)),
        }
    )


def fault_episodes(
    spark: SparkSession, data_dir: str, max_pause_seconds: int = 60
) -> DataFrame:
    """Sessionize each device's consecutive faulty readings into episodes.

    An episode ends at a normal reading or a gap longer than ``max_pause_seconds``. Unknown fault
    numbers are ignored, and resent readings are deduplicated.
    """
    event_time = F.col("event_time")
    is_faulty = F.col("fault_num") > NORMAL
    is_same_episode = event_time <= F.col("fault_before") + seconds(max_pause_seconds)
    faults = (
        build_reading_timeline(spark, data_dir, ["event_time"])
        .where(all_not_null("event_time") & has_known_fault_class())
        .one_per_position("reading_id")
        .annotate(fault_before=previous(F.when(is_faulty, event_time)))
        .where(is_faulty)
        .annotate(
            started_at=latest(F.when(is_same_episode, None).otherwise(event_time))
        )
        .frame()
    )
    return faults.groupBy("device_id", "started_at").agg(
        F.max(event_time).alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("fault_num").alias("max_fault_num"),
        F.min("voltage_v").alias("min_voltage_v"),
    )


def zone_fault_alert_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain one stored alert per zone and minute in which a device reports blackout risk."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    readings = stream_table(spark, data_dir, "meter_readings")
    meters = read_table(spark, data_dir, "meters")
    start_zone_alerts(readings, meters, warehouse, runner).awaitTermination()
    return RevisionStore(warehouse, ZONE_ALERTS).current()
