"""Charts relating demand to calendar attributes and temperature."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.clock import in_range, window_start
from voltlake.functions.common import explode_records
from voltlake.operators.correlation import moments, pearson_correlation, pool_moments
from voltlake.operators.ranking import top_per_key
from voltlake.sources.feeds import valid_readings
from voltlake.sources.star import read_facts, read_star_table

SCATTER_POINTS_PER_HOUR = 200


def weekend_demand_profile(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compare hourly demand between weekdays and weekends, using the time dimension.

    Facts with no matching dimension row are grouped under null keys rather than dropped.
    """
    facts = read_facts(spark, data_dir, start, end)
    minute_stats = facts.groupBy("time_id").agg(
        F.count("*").alias("fact_rows"),
        F.sum("avg_power_kw").alias("power_sum"),
        F.count("avg_power_kw").alias("power_count"),
        F.max("avg_power_kw").alias("peak_power_kw"),
        F.sum("total_solar_generated").alias("total_solar_generated"),
    )
    enriched = minute_stats.join(
        read_star_table(spark, data_dir, "stored_times"), "time_id", "left"
    )
    return enriched.groupBy("is_weekend", "hour").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.try_divide(F.sum("power_sum"), F.sum("power_count")).alias("avg_power_kw"),
        F.max("peak_power_kw").alias("peak_power_kw"),
        F.sum("total_solar_generated").alias("total_solar_generated"),
    )


def demand_temperature_correlation(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Correlate power with temperature: overall, per day, per hour of the day and per device.

    The three time-based scopes are pooled from hourly moments. The coefficient is null if either
    variable has zero variance.
    """
    is_in_range = in_range("event_time", start, end)
    readings = valid_readings(spark, data_dir, "event_time", "temperature_c").where(
        is_in_range
    )
    moment_aggs = moments("power_kw", "temperature_c")

    hourly_moments = readings.groupBy(
        window_start("hour", "event_time").alias("hour_start")
    ).agg(*moment_aggs)
    buckets = {
        "all": F.lit("all"),
        "day": F.date_format("hour_start", "yyyy-MM-dd"),
        "hour": F.date_format("hour_start", "HH"),
    }
    scopes = explode_records(
        {"scope": F.lit(scope), "bucket": bucket} for scope, bucket in buckets.items()
    )
    by_time = pool_moments(hourly_moments.select(scopes, "*"), ["scope", "bucket"])

    device_label = F.coalesce(F.col("device_id").cast("string"), F.lit("unknown"))
    device_moments = readings.groupBy("device_id").agg(*moment_aggs)
    by_device = device_moments.withColumns(
        {"scope": F.lit("device"), "bucket": device_label}
    ).drop("device_id")
    combined = by_time.unionByName(by_device)
    return combined.select(
        "scope", "bucket", "pairs", pearson_correlation().alias("correlation")
    )


def correlation_scatter_sample(
    spark: SparkSession,
    data_dir: str,
    points: int = SCATTER_POINTS_PER_HOUR,
    seed: int = 0,
) -> DataFrame:
    """Take a stratified sample of up to ``points`` readings per hour of day for the scatter chart.

    Readings are ranked by a hash of their id and the seed, and the lowest hashes are selected, so
    the sample is uniform and independent of input order and partitioning.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64("reading_id", F.lit(seed)), 1)
    readings = valid_readings(
        spark, data_dir, "event_time", "temperature_c"
    ).withColumns(
        {
            "hour": F.hour("event_time"),
            "ticket": sample_hash,
            "magnitude": F.floor(F.log1p(sample_hash)),
        }
    )
    # Use a log-scale histogram of the hashes to prune rows that can't be selected before sorting.
    # The histogram is small: 44 buckets for each of the 24 hours.
    hour_window = Window.partitionBy("hour")
    preceding_count = F.sum("count").over(hour_window.orderBy("magnitude")) - F.col(
        "count"
    )
    histogram = (
        readings.groupBy("hour", "magnitude")
        .count()
        .withColumns(
            {
                "population": F.sum("count").over(hour_window),
                "can_win": preceding_count < points,
            }
        )
    )
    candidates = readings.join(
        F.broadcast(histogram.where("can_win")), ["hour", "magnitude"]
    )
    sample = top_per_key(candidates, ["hour"], ["ticket", "reading_id"], points, "draw")
    return sample.select(
        "hour", "draw", "population", "reading_id", "power_kw", "temperature_c"
    )
