"""Compare observed solar, wind, temperature and humidity with their expected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import weather
from voltlake.operators.lookups import previous
from voltlake.sources.feeds import read_readings, build_sample_timeline


def solar_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daylight solar output with the clear-sky baseline, per device and day."""
    hour = F.hour("event_time")
    readings = read_readings(spark, data_dir, "solar_kw")
    daily_stats = (
        readings.where(hour.between(*weather.DAYLIGHT_HOURS))
        .groupBy("device_id", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(weather.clear_sky_solar(hour)).alias("avg_expected_kw"),
            F.avg("solar_kw").alias("avg_solar_kw"),
        )
    )
    expected = F.col("avg_expected_kw")
    observed = F.col("avg_solar_kw")
    return daily_stats.withColumns(
        {"avg_shortfall_kw": expected - observed, "yield_ratio": observed / expected}
    )


def wind_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict wind power from the device's previous sample and report the residual as the gust."""
    samples = build_sample_timeline(spark, data_dir, "wind_kw").annotate(
        before=previous("wind_kw")
    )
    expected = weather.expected_wind(F.col("before"))
    return samples.frame().select(
        "sample_id",
        "device_id",
        expected.alias("expected_wind_kw"),
        (F.col("wind_kw") - expected).alias("gust_kw"),
    )


def climate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature with an hourly baseline, and humidity with a temperature-based one."""
    temperature = F.col("temperature_c")
    baseline_temperature = weather.baseline_temperature(F.hour("event_time"))
    baseline_humidity = weather.baseline_humidity(temperature)
    return read_readings(spark, data_dir, "event_time", "temperature_c").select(
        "reading_id",
        baseline_temperature.alias("baseline_temperature_c"),
        (temperature - baseline_temperature).alias("temperature_anomaly_c"),
        baseline_humidity.alias("baseline_humidity_pct"),
        (F.col("humidity_pct") - baseline_humidity).alias("humidity_anomaly_pct"),
    )
