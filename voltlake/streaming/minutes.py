"""Streaming minute facts, either finalized by a watermark or upserted and rolled up hourly."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.clock import (
    WATERMARK_DELAY_SECONDS,
    minute_id,
    period_start,
    seconds,
)
from voltlake.functions.common import all_not_null
from voltlake.operators.facts import (
    metric_aggregates,
    build_minute_facts,
    aggregate_per_minute,
)
from voltlake.operators.lateness import is_window_closed, with_prior_max_event_time
from voltlake.schemas import MINUTE, TIMESTAMP_TYPE
from voltlake.session import cached
from voltlake.sinks.layers import MINUTE_TOTALS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table, Warehouse
from voltlake.streaming.runner import MicroBatch, Runner

CLOSED_MINUTES = replace(
    MINUTE_TOTALS, name="fact_closed_minutes", per_load=True, regroup=False
)
TREND_MINUTES = replace(MINUTE_TOTALS, name="trend_minutes")
TREND_HOURS = Table(
    "trend_hours",
    {
        "hour_start": TIMESTAMP_TYPE,
        "minutes": "int",
        "event_count": "bigint",
        "avg_power_kw": "double",
        "peak_minute_power_kw": "double",
        "total_solar_generated": "double",
        "max_fault_num": "int",
    },
    key=("hour_start",),
    date_sql="hour_start",
)
MAX_EVENT_TIMES = Table(
    "_closed_minutes_newest",
    {"batch_id": "bigint", "newest": TIMESTAMP_TYPE},
    key=("batch_id",),
)
# Spark's watermark starts at the Unix epoch, so shift event times 2,000 years ahead to apply it.
WATERMARK_SHIFT = "INTERVAL 730485 DAYS"


def timely_readings(
    warehouse: ParquetWarehouse,
    delay_seconds: int,
    readings: DataFrame,
    load: MicroBatch,
) -> DataFrame:
    """Return the readings in a micro-batch that arrived before their minute window closed.

    Spark only advances the watermark between batches, so larger batches retain more late readings.
    This filter leaves nothing for the watermark to drop, regardless of batch boundaries.
    """
    warehouse.recover(MAX_EVENT_TIMES)
    prior_batches = warehouse.read(MAX_EVENT_TIMES).where(
        F.col("batch_id") < load.batch_id
    )
    # Collect the timestamp as a string so it round-trips through Python for any year.
    prior_max = F.lit(
        prior_batches.select(F.max("newest").cast("string")).first()[0]
    ).cast(TIMESTAMP_TYPE)
    new_max = F.greatest(F.max("event_time"), prior_max)
    max_by_batch = F.create_map(
        F.lit(load.batch_id - 1), prior_max, F.lit(load.batch_id), new_max
    )
    max_times = readings.select(max_by_batch.alias("marks")).select(F.explode("marks"))
    warehouse.merge(
        MAX_EVENT_TIMES, max_times.toDF(*MAX_EVENT_TIMES.columns), lambda _, new: new
    )

    is_too_late = is_window_closed(F.greatest("newest", prior_max), delay_seconds)
    return with_prior_max_event_time(readings).where(~is_too_late).drop("newest")


def start_closed_minutes(
    readings: DataFrame,
    warehouse: Warehouse,
    runner: Runner,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Append each minute's fact once, when the watermark passes its end, and evict its state.

    Readings for a closed window are dropped. The watermark tracks the maximum event time across
    the whole stream, so increase the delay if some partitions lag behind others.
    """
    shift = F.expr(WATERMARK_SHIFT)
    # Watermarks require a time-zone-aware timestamp.
    shifted = readings.withColumn("event_time", F.to_timestamp("event_time") + shift)
    timestamped = shifted.where(all_not_null("event_time"))
    minute_facts = aggregate_per_minute(
        timestamped.withWatermark("event_time", f"{delay_seconds} seconds"),
        *metric_aggregates(),
    )
    return runner.start_totals(
        CLOSED_MINUTES.name,
        minute_facts.withColumn(MINUTE, F.col(MINUTE) - shift).withColumn(
            "time_id", minute_id(MINUTE)
        ),
        lambda closed_facts, load: warehouse.append(
            CLOSED_MINUTES, closed_facts, load.name
        ),
        output_mode="append",
    )


def late_input(
    readings: DataFrame,
    closed_facts: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Return one row counting the readings in closed windows and how many were dropped as late.

    Spark's built-in metric counts late groups after partial aggregation; this counts readings.
    """
    max_event_time = readings.select(F.max("event_time")).scalar()
    cutoff = period_start("minute", max_event_time - seconds(delay_seconds))
    aggregated_count = closed_facts.select(
        F.coalesce(F.sum("event_count"), F.lit(0))
    ).scalar()
    counts = readings.where(F.col("event_time") < cutoff).select(
        F.count("*").alias("readings")
    )
    return counts.withColumn("dropped_readings", F.col("readings") - aggregated_count)


def compute_hourly_trend(minute_facts: DataFrame) -> DataFrame:
    """Roll up minute facts by hour, weighting each minute equally in the average."""
    return minute_facts.groupBy(period_start("hour", MINUTE).alias("hour_start")).agg(
        F.count("*").alias("minutes"),
        F.sum("event_count").alias("event_count"),
        F.avg("avg_power_kw").alias("avg_power_kw"),
        F.max("avg_power_kw").alias("peak_minute_power_kw"),
        F.sum("total_solar_generated").alias("total_solar_generated"),
        F.max("max_fault_num").alias("max_fault_num"),
    )


def start_hourly_trend(
    readings: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> StreamingQuery:
    """Upsert each batch's updated minute facts and recompute hourly rollups for affected dates."""

    def write_batch(updates: DataFrame, _: MicroBatch) -> None:
        with cached(updates):
            warehouse.upsert(TREND_MINUTES, updates)
            affected_date_facts = warehouse.read_beside(TREND_MINUTES, updates)
        warehouse.replace(TREND_HOURS, compute_hourly_trend(affected_date_facts))

    return runner.start_totals(
        TREND_HOURS.name, build_minute_facts(readings), write_batch, "update"
    )
