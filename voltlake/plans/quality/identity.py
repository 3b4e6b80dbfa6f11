"""Deduplication and surrogate key assignment for meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.validity import VALIDATED_COLUMNS, is_valid
from voltlake.operators.lookups import row_number
from voltlake.operators.ranking import first_per_key
from voltlake.operators.timeline import Timeline
from voltlake.schemas import SCHEMAS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import stream_table
from voltlake.sources.feeds import ARRIVAL_ORDER, read_readings
from voltlake.streaming.deduplication import UNIQUE_READINGS, start_deduplication
from voltlake.streaming.runner import Runner

FIRST_ARRIVALS = Table(
    "first_arrivals",
    {**SCHEMAS["meter_readings"], "copies": "bigint"},
    key=("reading_id",),
)


def reading_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate on device and event time, storing the first arrival with its occurrence count.

    Readings with a null event time can't be identified as duplicates, so they are always kept.
    """
    null_time_key = F.when(F.col("event_time").isNull(), F.col("reading_id"))
    readings = read_readings(spark, data_dir).withColumn("untimed_id", null_time_key)
    keys = ["event_time", "device_id", "untimed_id"]
    deduplicated = first_per_key(readings, keys, ARRIVAL_ORDER, count_as="copies")
    stored = ParquetWarehouse(spark, warehouse_dir).store(FIRST_ARRIVALS, deduplicated)
    return stored.select(
        "reading_id", "device_id", "event_time", "power_kw", "price_gbp", "copies"
    )


def reading_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream valid readings into a table, deduplicating on device and event time."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    readings = stream_table(spark, data_dir, "meter_readings")
    start_deduplication(readings, warehouse, runner).awaitTermination()
    stored = warehouse.read(UNIQUE_READINGS)
    return stored.select("device_id", "event_time", "reading_id", *VALIDATED_COLUMNS)


def silver_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys (1, 2, 3, ...) to valid readings in arrival order."""
    arrivals = Timeline.of(read_readings(spark, data_dir), [], ARRIVAL_ORDER)
    numbered = arrivals.where(is_valid()).annotate(id=row_number())
    return numbered.frame().select("reading_id", "id", "received_at")
