"""Gold layer aggregations for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.clock import (
    calendar_fields,
    minute_id,
    row_order_key,
    window_start,
)
from voltlake.functions.common import all_not_null
from voltlake.operators.joins import with_zone
from voltlake.schemas import MINUTE

METRIC_INPUTS = ("event_time", "power_kw", "fault_num", "solar_kw", "temperature_c")
PARTIAL_METRICS = {
    "power_sum": "double",
    "power_count": "bigint",
    "max_fault_num": "int",
    "total_solar_generated": "double",
    "temperature_sum": "double",
    "temperature_count": "bigint",
    "event_count": "bigint",
}


def metric_aggregates() -> list[Column]:
    """Return aggregates for demand, worst fault, solar output, temperature and event count.

    ``total_solar_generated`` is a sum of kW samples, not a measure of energy.
    """
    return [
        F.avg("power_kw").alias("avg_power_kw"),
        F.max("fault_num").alias("max_fault_num"),
        F.sum("solar_kw").alias("total_solar_generated"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.count("*").alias("event_count"),
    ]


def partial_metric_aggregates() -> list[Column]:
    """Return mergeable partial aggregates, using sums and counts instead of averages."""
    return [
        F.sum("power_kw").alias("power_sum"),
        F.count("power_kw").alias("power_count"),
        F.max("fault_num").alias("max_fault_num"),
        F.sum("solar_kw").alias("total_solar_generated"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.count("temperature_c").alias("temperature_count"),
        F.count("*").alias("event_count"),
    ]


def merge_partial_metrics() -> list[Column]:
    """Return aggregates that merge rows of partial metrics into a single partial row."""
    return [
        (F.max(name) if name == "max_fault_num" else F.sum(name)).alias(name)
        for name in PARTIAL_METRICS
    ]


def finalize_metrics() -> list[Column]:
    """Derive the :func:`metric_aggregates` columns from one row of partial metrics."""
    return [
        F.try_divide("power_sum", "power_count").alias("avg_power_kw"),
        F.col("max_fault_num"),
        F.col("total_solar_generated"),
        F.try_divide("temperature_sum", "temperature_count").alias("avg_temperature_c"),
        F.col("event_count"),
    ]


def aggregate_per_minute(
    events: DataFrame, *aggs: Column, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate events in one-minute tumbling windows, dropping rows with a null ``event_time``."""
    windowed_df = events.groupBy(F.window("event_time", "1 minute"), *by).agg(*aggs)
    minute_start = F.col("window.start").cast("timestamp_ntz").alias(MINUTE)
    return windowed_df.select(minute_start, *windowed_df.columns[1:])


def build_minute_facts(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one network-wide fact row per minute with events, including any ``extra_aggs``."""
    return aggregate_per_minute(events, *metric_aggregates(), *extra_aggs).select(
        minute_id(MINUTE).alias("time_id"), "*"
    )


def build_zone_partials(
    events: DataFrame, meters: DataFrame, priced: bool = False
) -> DataFrame:
    """Build partial metrics per grid zone and minute, including the closing price if ``priced``.

    Events are pre-aggregated per device and minute so that a hot device can't skew the zone join.
    """
    closing_aggs = closing_price_aggregates() if priced else []
    if priced:
        events = with_price_position(events)
    per_device_df = aggregate_per_minute(
        events, *partial_metric_aggregates(), *closing_aggs, by=["device_id"]
    )
    grouped_by_zone = with_zone(per_device_df, meters).groupBy("grid_zone", MINUTE)
    return grouped_by_zone.agg(*merge_partial_metrics(), *closing_aggs)


def build_zone_facts(events: DataFrame, meters: DataFrame) -> DataFrame:
    """Build one fact row per grid zone and minute with events."""
    return build_zone_partials(events, meters).select(
        "grid_zone", MINUTE, *finalize_metrics()
    )


def time_dimension(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Build the time dimension, with one row for each minute that has events."""
    minutes_df = events.select(window_start("minute", time).alias("minute_start"))
    return minutes_df.distinct().select(*calendar_fields("minute_start"))


def price_snapshots(events: DataFrame) -> DataFrame:
    """Return one current, open-ended dimension row per distinct price and minute."""
    prices_df = events.where(all_not_null("price_gbp")).select(
        F.col("price_gbp").alias("price_value"),
        window_start("minute", "event_time").alias("effective_date"),
    )
    return prices_df.distinct().withColumns(
        {"expiry_date": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)}
    )


def with_price_position(readings: DataFrame) -> DataFrame:
    """Add ``price_position``, a sort key on time and id that is null if there is no price."""
    sort_key = F.when(
        all_not_null("price_gbp"), row_order_key("event_time", "reading_id")
    )
    return readings.withColumn("price_position", sort_key)


def closing_price_aggregates() -> list[Column]:
    """Return aggregates for the latest price and its position. The output can be re-aggregated."""
    return [
        F.max_by("price_gbp", "price_position").alias("price_gbp"),
        F.max("price_position").alias("price_position"),
    ]
