"""Demand and price forecasts, backtested on a holdout period that starts at a cutoff.

Both use seasonal means, which need one pass over the readings and no single-node model fitting.
Measurements at or after the cutoff never leak into a forecast.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.clock import quarter_of_day, time_literal, window_start
from voltlake.functions.common import clamp, smoothed_mean
from voltlake.functions.signals import SIGNAL_LIMITS, SMOOTHING_PARAMS
from voltlake.session import materialize
from voltlake.sources.feeds import valid_readings

CUTOFF = datetime(2024, 3, 8)
# Weight of the prior (the parent group's mean), as a pseudo-count of observed hours.
PRIOR_HOURS = 0.4


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each device's mean power for the hours in which it reported from ``cutoff`` on.

    The forecast is the device's training mean for that quarter of the day. Sparse groups shrink
    toward the device's overall mean, which in turn shrinks toward the fleet mean.
    """
    readings = valid_readings(spark, data_dir, "device_id")
    training = readings.where(F.col("event_time") < time_literal(cutoff))
    fleet_mean = training.select(F.coalesce(F.avg("power_kw"), F.lit(0.0))).scalar()
    hourly_means = _compute_hourly_means(readings, "power_kw", cutoff, "device_id")
    device_mean = _training_mean(fleet_mean, "device_id")
    forecast = _training_mean(device_mean, "device_id", quarter_of_day("hour_start"))
    return _predict_holdout(hourly_means, "power_kw", forecast)


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast the network's mean price for the hours with readings from ``cutoff`` on.

    The forecast is the training mean for that hour of the day, clamped to the tariff floor and cap.
    """
    readings = valid_readings(spark, data_dir, "price_gbp")
    hourly_means = materialize(_compute_hourly_means(readings, "price_gbp", cutoff))
    global_mean = hourly_means.select(
        F.coalesce(F.avg("known"), F.lit(SMOOTHING_PARAMS["price_gbp"].start))
    ).scalar()
    forecast = _training_mean(global_mean, F.hour("hour_start"))
    return _predict_holdout(
        hourly_means, "price_gbp", clamp(forecast, *SIGNAL_LIMITS["price_gbp"])
    )


def _compute_hourly_means(
    readings: DataFrame, column: str, cutoff: datetime, *keys: str
) -> DataFrame:
    """Compute the ``actual`` mean per key and hour, copied to ``known`` only before the cutoff."""
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError("The cut-off must be the start of an hour.")
    hour = window_start("hour", "event_time").alias("hour_start")
    hourly_means = readings.groupBy(*keys, hour).agg(F.avg(column).alias("actual"))
    is_training = F.col("hour_start") < time_literal(cutoff)
    return hourly_means.withColumn("known", F.when(is_training, F.col("actual")))


def _training_mean(prior: Column, *partition_by: Column | str) -> Column:
    """Return the mean of each partition's training hours, smoothed toward ``prior``.

    Window partitions stay small because each has at most one row per calendar hour.
    """
    window = Window.partitionBy(*partition_by)
    total = F.sum("known").over(window)
    count = F.count("known").over(window)
    return smoothed_mean(total, count, prior, PRIOR_HOURS)


def _predict_holdout(
    hourly_means: DataFrame, column: str, forecast: Column
) -> DataFrame:
    predictions = hourly_means.withColumn(f"predicted_{column}", forecast).where(
        F.col("known").isNull()
    )
    return predictions.drop("known").withColumnRenamed("actual", f"actual_{column}")
