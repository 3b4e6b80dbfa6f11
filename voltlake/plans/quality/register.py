"""Reconcile the device registry with the devices that report readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null, explode_matching_names
from voltlake.operators.joins import join_dimension
from voltlake.sources.archive import read_table
from voltlake.sources.feeds import read_readings


def meter_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices that have no readings or whose readings are excluded from the zone reports.

    The issues are ``unregistered``, ``silent``, ``no_zone``, and ``unknown_zone`` for a zone code
    missing from the location dimension. ``readings`` is the number of affected readings.
    """
    readings = read_readings(spark, data_dir, "device_id")
    reading_counts = readings.groupBy("device_id").agg(F.count("*").alias("readings"))
    zones = (
        read_table(spark, data_dir, "stored_locations").select("grid_zone").distinct()
    )
    meters = read_table(spark, data_dir, "meters").withColumn(
        "is_registered", F.lit(True)
    )
    registry = join_dimension(
        meters, zones.withColumn("is_known_zone", F.lit(True)), "grid_zone"
    )
    issues = explode_matching_names(
        unregistered=~all_not_null("is_registered"),
        silent=~all_not_null("readings"),
        no_zone=all_not_null("is_registered") & ~all_not_null("grid_zone"),
        unknown_zone=all_not_null("grid_zone") & ~all_not_null("is_known_zone"),
    )
    return reading_counts.join(registry, "device_id", "full").select(
        "device_id",
        issues.alias("issue"),
        "grid_zone",
        F.zeroifnull("readings").alias("readings"),
    )
