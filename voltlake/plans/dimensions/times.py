"""Jobs for the append-only, minute-grain time dimension."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.facts import time_dimension
from voltlake.operators.ranking import PREVIEW_ROWS, take_numbered_rows
from voltlake.sinks.layers import TIME_DIMENSION
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.archive import read_table
from voltlake.sources.feeds import read_readings
from voltlake.sources.star import read_star_table

EXTENDED_CALENDAR = replace(
    TIME_DIMENSION,
    name="dim_time_extended",
    columns={**TIME_DIMENSION.columns, "inserted": "boolean"},
    per_load=True,
    defaults={"inserted": "false"},
)


def time_dimension_insert_missing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert missing minutes from the readings into a stored copy of the time dimension.

    Existing rows are never updated, even if incorrect. New rows are flagged with ``inserted``.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    warehouse.seed(EXTENDED_CALENDAR, read_table(spark, data_dir, "stored_times"))
    observed = time_dimension(read_readings(spark, data_dir))
    warehouse.insert_missing(
        EXTENDED_CALENDAR, observed.withColumn("inserted", F.lit(True))
    )
    return warehouse.read(EXTENDED_CALENDAR)


def time_dimension_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a few arbitrary rows of the time dimension to check that it is populated."""
    return take_numbered_rows(read_star_table(spark, data_dir, "stored_times"), rows)
