"""Dashboard views by grid zone. Readings from devices with no known zone are grouped under null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import period_start
from voltlake.functions.common import all_not_null, percentage
from voltlake.functions.faults import BLACKOUT_RISK, NORMAL, is_known_fault
from voltlake.functions.validity import is_valid
from voltlake.operators.joins import join_dimension, with_zone
from voltlake.operators.ranking import lowest_id_per_key, top_per_key
from voltlake.sources.archive import read_table
from voltlake.sources.feeds import read_readings, valid_readings

VOLTAGE_QUANTILES = {"p05_voltage_v": 0.05, "p50_voltage_v": 0.5, "p95_voltage_v": 0.95}
# An estimate's rank error is at most the zone's reading count divided by this value.
QUANTILE_ACCURACY = 250


def worst_devices_per_zone(
    spark: SparkSession, data_dir: str, devices: int = 3
) -> DataFrame:
    """Rank the devices with the most reported faults in each known zone, for maintenance."""
    fault_counts = (
        read_readings(spark, data_dir, "device_id")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_known_fault()).alias("fault_readings"),
            F.count_if(F.col("fault_num") == BLACKOUT_RISK).alias("blackout_readings"),
        )
        .where(F.col("fault_readings") > 0)
    )
    enriched = with_zone(fault_counts, read_table(spark, data_dir, "meters")).where(
        all_not_null("grid_zone")
    )
    order_by = [
        F.desc("fault_readings"),
        F.desc("blackout_readings"),
        F.asc("device_id"),
    ]
    ranked = top_per_key(enriched, ["grid_zone"], order_by, devices, "zone_rank")
    return ranked.select("grid_zone", "zone_rank", *fault_counts.columns)


def zone_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reading, device and fault counts, error rate, and mean and peak demand per zone.

    Resent readings are deduplicated. Demand, peak and fault metrics use valid readings only.
    """
    validated = read_readings(spark, data_dir, "event_time").select(
        "device_id",
        "event_time",
        "reading_id",
        F.when(is_valid(), F.col("power_kw")).alias("power_kw"),
        (is_valid() & (F.col("fault_num") > NORMAL)).alias("is_fault"),
    )
    readings = lowest_id_per_key(validated, ["event_time", "device_id"], "reading_id")
    # The minimum of this struct is the highest power, with ties broken by earliest event time.
    peak = F.struct((-F.col("power_kw")).alias("rank"), "event_time", "power_kw")
    daily_device_stats = readings.groupBy(
        "device_id", F.to_date("event_time").alias("event_date")
    ).agg(
        F.count("*").alias("readings"),
        F.count("power_kw").alias("valid"),
        F.sum("power_kw").alias("power_sum"),
        F.min(F.when(all_not_null("power_kw"), peak)).alias("peak"),
        F.count_if("is_fault").alias("faults"),
    )
    total_count = F.sum("readings")
    valid_count = F.sum("valid")
    return (
        with_zone(daily_device_stats, read_table(spark, data_dir, "meters"))
        .groupBy("grid_zone", "event_date")
        .agg(
            total_count.alias("readings"),
            F.count("device_id").alias("devices"),
            percentage(total_count - valid_count, total_count).alias("error_rate_pct"),
            F.try_divide(F.sum("power_sum"), valid_count).alias("avg_power_kw"),
            F.min("peak")["power_kw"].alias("peak_power_kw"),
            period_start("minute", F.min("peak")["event_time"]).alias("peak_minute"),
            F.sum("faults").alias("fault_readings"),
        )
    )


def voltage_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th voltage percentiles of each zone's valid readings.

    Each task pre-aggregates into one sketch per zone, so a skewed zone stays spread across tasks.
    """
    device_zones = read_table(spark, data_dir, "meters").select(
        "device_id", "grid_zone"
    )
    enriched = join_dimension(
        valid_readings(spark, data_dir), device_zones, "device_id"
    )
    percentiles = F.percentile_approx(
        "voltage_v", [*VOLTAGE_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return enriched.groupBy("grid_zone").agg(
        F.count("*").alias("readings"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(VOLTAGE_QUANTILES)
        ),
    )
