"""Data quality validation and consistency checks for meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.errors import IntegrityError
from voltlake.functions import electrical
from voltlake.functions.common import percentage, explode_records
from voltlake.functions.validity import (
    VALIDATED_COLUMNS,
    OK_FLAG,
    VALIDATION_RULES,
    failed_rules,
    is_valid,
    quality_flag,
    quality_score,
)
from voltlake.operators.lookups import row_count, row_number, running_sum
from voltlake.schemas import SCHEMAS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.feeds import ARRIVAL_ORDER, read_readings, build_reading_timeline

ACCEPTED = Table("accepted_readings", SCHEMAS["meter_readings"], key=("reading_id",))
QUARANTINE = Table(
    "quarantined_readings",
    {**ACCEPTED.columns, "failed_rules": "string"},
    key=("reading_id",),
)

EVENTS_PER_REPORT = 10
# Devices round to two decimals, and derive some values from others that are already rounded.
REPORTING_TOLERANCE = 0.015


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reading with the first validation rule it fails, and score it 0 or 100."""
    return read_readings(spark, data_dir).select(
        "reading_id",
        "device_id",
        "event_time",
        quality_flag().alias("data_quality_flag"),
        quality_score().alias("quality_score"),
    )


def reading_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid readings to the accepted table and invalid readings to the quarantine table.

    Returns the quarantined readings with their failed rules. Raises ``IntegrityError`` unless each
    reading appears exactly once across the two tables.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    readings = read_readings(spark, data_dir)
    accepted = warehouse.store(ACCEPTED, readings.where(is_valid()))
    rejected = readings.where(~is_valid()).withColumn("failed_rules", failed_rules())
    quarantined = warehouse.store(QUARANTINE, rejected)
    reconcile_readings(readings, accepted.unionByName(quarantined.drop("failed_rules")))
    return quarantined.select(
        "reading_id", "device_id", *VALIDATED_COLUMNS, "failed_rules"
    )


def reconcile_readings(source_df: DataFrame, target_df: DataFrame) -> None:
    """Check that row counts and ID checksums match, without shuffling individual rows."""
    signed_ids = source_df.select("reading_id", F.lit(-1).alias("sign")).unionByName(
        target_df.select("reading_id", F.lit(1).alias("sign"))
    )
    id_hash = F.xxhash64("reading_id").cast("decimal(19,0)")
    count_diff, hash_diff = signed_ids.select(
        F.sum("sign"), F.sum(id_hash * F.col("sign"))
    ).first()
    if count_diff or hash_diff:
        raise IntegrityError(
            f"The stored readings differ from the input ({count_diff:+} rows)."
        )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per quality flag; the ``ALL_INVALID`` percentage is the error rate."""
    flag = F.col("data_quality_flag")
    categories = {
        **{
            name: flag == name
            for name in (OK_FLAG, *(rule.flag for rule in VALIDATION_RULES))
        },
        "ALL_INVALID": flag != OK_FLAG,
        "ALL": F.lit(True),
    }
    totals = reading_quality_flags(spark, data_dir).select(
        *(F.count_if(condition).alias(name) for name, condition in categories.items())
    )
    return totals.select(
        explode_records(
            {
                "category": F.lit(name),
                "readings": F.col(name),
                "share_pct": percentage(F.col(name), F.col("ALL")),
            }
            for name in categories
        )
    )


def running_error_rate(
    spark: SparkSession, data_dir: str, events_per_report: int = EVENTS_PER_REPORT
) -> DataFrame:
    """Report each device's cumulative invalid-reading rate every N events and at its last event."""
    event_count = F.col("events_so_far")
    error_count = F.col("errors_so_far")
    timeline = build_reading_timeline(spark, data_dir, ARRIVAL_ORDER)
    counts = timeline.with_columns(error=(~is_valid()).cast("int")).annotate(
        events_so_far=row_number(),
        errors_so_far=running_sum("error"),
        all_events=row_count(),
    )
    reports = counts.frame().where(
        (event_count % events_per_report == 0) | (event_count == F.col("all_events"))
    )
    error_rate = percentage(error_count, event_count).alias("error_rate_pct")
    return reports.select(
        "device_id", event_count, "reading_id", error_count, error_rate
    )


def reported_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each reading's derived values and list reported values outside the tolerance."""
    power = F.col("power_kw")
    apparent_power = electrical.apparent_power()
    expected_values = {
        "power_kw": apparent_power * F.col("power_factor"),
        "reactive_power_kvar": electrical.reactive_power(apparent_power, power),
        "grid_in_kw": electrical.grid_import(power),
        "grid_out_kw": electrical.grid_export(power),
        "voltage_fluct_pct": electrical.voltage_deviation(),
    }
    checks = explode_records(
        {"field": F.lit(field), "reported": F.col(field), "expected": expected}
        for field, expected in expected_values.items()
    )
    deviation = F.abs(F.col("reported") - F.col("expected"))
    comparisons = read_readings(spark, data_dir).select("reading_id", checks)
    return comparisons.where(deviation > REPORTING_TOLERANCE)
