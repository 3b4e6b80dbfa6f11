"""Detect late-arriving readings and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.clock import (
    REPORTING_INTERVAL_SECONDS,
    SECONDS_PER_MINUTE,
    WATERMARK_DELAY_SECONDS,
    seconds,
    seconds_between,
)
from voltlake.functions.common import percentage
from voltlake.operators.facts import aggregate_per_minute
from voltlake.operators.lateness import (
    minute_end,
    is_window_closed,
    with_prior_max_event_time,
)
from voltlake.schemas import MINUTE
from voltlake.sources.feeds import DEVICE_KEY, read_readings

# Watermark delays to compare, in seconds, from zero to two days.
CANDIDATE_DELAYS = (0, 5, 30, 60, 300, 1_800, 3_600, 21_600, 86_400, 172_800)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute between a device's consecutive readings.

    Such gaps always cross a minute boundary, so only each minute's first and last event times are
    compared. This limits skew: even the busiest device has at most one row per minute.
    """
    minute_bounds = aggregate_per_minute(
        read_readings(spark, data_dir, "device_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        by=DEVICE_KEY,
    )
    gaps = minute_bounds.select(
        "device_id",
        F.lag("last_time")
        .over(Window.partitionBy(*DEVICE_KEY).orderBy(MINUTE))
        .alias("gap_start"),
        F.col("first_time").alias("gap_end"),
    ).withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    gap_seconds = F.col("gap_seconds")
    missed_readings = F.floor(gap_seconds / REPORTING_INTERVAL_SECONDS) - 1
    return gaps.where(gap_seconds > SECONDS_PER_MINUTE).withColumn(
        "missed_readings", missed_readings
    )


def late_reading_report(
    spark: SparkSession, data_dir: str, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """List readings that arrived behind the watermark, and whether their minute window had closed.

    The watermark is the maximum event time previously seen across all devices, minus the delay.
    """
    event_time = F.col("event_time")
    watermark = F.col("watermark")
    return (
        with_prior_max_event_time(read_readings(spark, data_dir))
        .withColumn("watermark", F.col("newest") - seconds(delay_seconds))
        .where(event_time < watermark)
        .select(
            "reading_id",
            event_time,
            watermark,
            seconds_between(event_time, watermark).alias("seconds_late"),
            is_window_closed(F.col("newest"), delay_seconds).alias("minute_closed"),
        )
    )


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be late or dropped under each candidate watermark delay.

    A late reading is dropped if its minute window has closed. Use the profile to tune the watermark
    of a windowed aggregation: a longer delay drops less data but adds equal latency to every fact.
    """
    lags = with_prior_max_event_time(read_readings(spark, data_dir)).select(
        seconds_between("event_time", "newest").alias("behind"),
        seconds_between(minute_end("event_time"), "newest").alias("past_minute"),
    )
    totals = lags.select(
        F.array(
            *(
                F.struct(
                    F.lit(delay).alias("delay_seconds"),
                    F.count("*").alias("readings"),
                    F.count_if(F.col("behind") > delay).alias("late_readings"),
                    F.count_if(F.col("past_minute") >= delay).alias("lost_readings"),
                )
                for delay in CANDIDATE_DELAYS
            )
        ).alias("profile")
    )
    lost_pct = percentage(F.col("lost_readings"), F.col("readings"))
    return totals.select(F.inline("profile")).withColumn("lost_pct", lost_pct)
