"""Clamping and smoothing of each device's slowly varying signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import clamp
from voltlake.functions.signals import SIGNAL_LIMITS, SMOOTHED_COLUMNS, SMOOTHING_PARAMS
from voltlake.operators.smoothing import smooth
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.feeds import read_distinct_samples, build_sample_timeline
from voltlake.streaming.devices import (
    SMOOTHED_SIGNALS,
    SMOOTHER_INPUTS,
    start_smoothing,
)
from voltlake.streaming.replay import Replay
from voltlake.streaming.revisions import RevisionStore


def sensor_clamping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp solar, wind, humidity and price to their limits, and count the clamped fields."""
    clamped_count = sum(
        F.when(~F.col(name).between(*limits), 1).otherwise(0)
        for name, limits in SIGNAL_LIMITS.items()
    )
    return read_distinct_samples(spark, data_dir, *SIGNAL_LIMITS).select(
        "sample_id",
        *(
            clamp(F.col(name), *limits).alias(name)
            for name, limits in SIGNAL_LIMITS.items()
        ),
        clamped_count.alias("clamped_fields"),
    )


def sensor_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-device exponential moving averages of solar, temperature, humidity and price.

    Returns one row per sample. Averages aren't clamped, and a null leaves its average unchanged.
    """
    signals = {
        name: smoothing.unlimited() for name, smoothing in SMOOTHING_PARAMS.items()
    }
    smoothed = smooth(build_sample_timeline(spark, data_dir).select(*signals), signals)
    return smoothed.select("sample_id", "device_id", *signals).withColumnsRenamed(
        SMOOTHED_COLUMNS
    )


def sensor_smoothing_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Replay the samples in arrival order and maintain each device's clamped moving averages."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    replay = Replay(
        warehouse, SMOOTHED_SIGNALS.name, data_dir, "sensor_samples", SMOOTHER_INPUTS
    )
    for samples in replay.steps(continuous):
        start_smoothing(
            samples, warehouse, replay.runner(), replay.released
        ).awaitTermination()
    return RevisionStore(warehouse, SMOOTHED_SIGNALS).current().drop("last_received_at")
