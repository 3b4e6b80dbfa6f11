"""Dynamic pricing: compare reported prices with the formula, and replay the tariff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import tariff
from voltlake.functions.electrical import POWER_INPUT_COLUMNS, real_power
from voltlake.functions.signals import SMOOTHING_PARAMS
from voltlake.operators.smoothing import smooth
from voltlake.sources.feeds import build_sample_timeline, valid_readings


def peak_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare evening peak and off-peak hours per day, with and without the surcharge."""
    period_stats = (
        valid_readings(spark, data_dir, "event_time", "price_gbp")
        .groupBy(
            F.to_date("event_time").alias("event_date"),
            tariff.is_peak("event_time").alias("is_peak"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("power_kw").alias("avg_power_kw"),
            F.avg("price_gbp").alias("avg_price_gbp"),
        )
    )
    surcharge = tariff.surcharge(F.col("is_peak"))
    return period_stats.withColumns(
        {
            "surcharge_gbp": surcharge,
            "avg_base_price_gbp": F.col("avg_price_gbp") - surcharge,
        }
    )


def price_model_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid reading's price residual against the supply and demand formula."""
    readings = valid_readings(
        spark, data_dir, "event_time", "solar_kw", "wind_kw", "price_gbp"
    )
    expected = tariff.target_price(F.col("power_kw"), "event_time")
    return readings.select(
        "reading_id",
        tariff.is_peak("event_time").alias("is_peak"),
        expected.alias("expected_price_gbp"),
        (F.col("price_gbp") - expected).alias("residual_gbp"),
    )


def dynamic_price_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each device's tariff by smoothing the target price within the floor and cap."""
    target = tariff.target_price(real_power(), "sampled_at")
    samples = build_sample_timeline(
        spark, data_dir, *POWER_INPUT_COLUMNS, "solar_kw", "wind_kw"
    )
    targets = samples.select(
        target.alias("target_price_gbp"), target.alias("tariff_gbp")
    )
    smoothed = smooth(targets, {"tariff_gbp": SMOOTHING_PARAMS["price_gbp"]})
    return smoothed.select("sample_id", "device_id", "target_price_gbp", "tariff_gbp")
