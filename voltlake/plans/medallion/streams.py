"""Entry points for streaming the medallion layers, individually or together.

Each job reads the topic archived in ``data_dir``, or the live topic if that is a ``kafka://`` URL.
With ``continuous``, it runs indefinitely and checkpoints every ten seconds; otherwise it stops once
all available data is processed. Rerunning with the same ``warehouse_dir`` resumes from the
checkpoint without losing or duplicating messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltlake.sinks.layers import (
    BRONZE,
    MINUTE_FACTS,
    MINUTE_TOTALS,
    PRICE_SNAPSHOTS,
    SILVER,
    TIME_DIMENSION,
)
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.feeds import stream_messages
from voltlake.streaming.layers import ALL_TABLES, LAYERS, start_layers, summarize_tables
from voltlake.streaming.runner import Runner, await_all


def bronze_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Run the bronze layer: append every decodable message, reserialized as JSON."""
    return _populate_tables([BRONZE], spark, data_dir, warehouse_dir, continuous).read(
        BRONZE
    )


def silver_validate_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Run the silver layer: append events with valid power, voltage and current.

    ``processed_timestamp`` is stored but dropped from the result because it is non-deterministic.
    """
    warehouse = _populate_tables([SILVER], spark, data_dir, warehouse_dir, continuous)
    return warehouse.read(SILVER).drop("processed_timestamp")


def gold_minute_fact_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain the one-minute fact table; late events update the row for their minute.

    Invalid events are included. :func:`gold_layer_stream` also loads the two dimension tables.
    """
    warehouse = _populate_tables(
        [MINUTE_FACTS], spark, data_dir, warehouse_dir, continuous
    )
    return warehouse.read(MINUTE_FACTS).select(*MINUTE_TOTALS.columns)


def gold_time_dimension_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain the time dimension, with one row for each minute that has an event."""
    return _populate_tables(
        [TIME_DIMENSION], spark, data_dir, warehouse_dir, continuous
    ).read(TIME_DIMENSION)


def gold_price_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Record each distinct price per minute as a current version that is never expired."""
    warehouse = _populate_tables(
        [PRICE_SNAPSHOTS], spark, data_dir, warehouse_dir, continuous
    )
    return warehouse.read(PRICE_SNAPSHOTS)


def gold_layer_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Run the gold layer (facts, time dimension and prices) and return a summary per table."""
    tables = LAYERS["gold"]
    return summarize_tables(
        _populate_tables(tables, spark, data_dir, warehouse_dir, continuous), tables
    )


def medallion_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Fan one topic out to all three layers and return a summary of each of the five tables."""
    return summarize_tables(
        _populate_tables(ALL_TABLES, spark, data_dir, warehouse_dir, continuous)
    )


def _populate_tables(
    tables: Sequence[Table],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    continuous: bool,
) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    await_all(start_layers(stream_messages(spark, data_dir), warehouse, runner, tables))
    return warehouse
