"""Continuous medallion pipeline from Kafka to a relational database, plus warehouse checks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import explode_records
from voltlake.operators.joins import union_all
from voltlake.operators.ranking import PREVIEW_ROWS, take_numbered_rows
from voltlake.operators.timeline import with_sequence_number
from voltlake.plans.dashboard.tiles import TILES, build_headline_tiles
from voltlake.schemas import MESSAGES, MINUTE, TIMESTAMP_TYPE
from voltlake.session import materialize
from voltlake.sinks.jdbc import JdbcWarehouse
from voltlake.sinks.layers import MINUTE_FACTS, PRICE_SNAPSHOTS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table, Warehouse
from voltlake.sources.broker import Topic, is_topic
from voltlake.sources.feeds import stream_messages
from voltlake.streaming.layers import LAYERS, start_layers, summarize_tables
from voltlake.streaming.replay import Replay
from voltlake.streaming.runner import Runner, await_all, stop_all


def live_broker_to_database(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    jdbc_url: str | None = None,
    layers: str = ",".join(LAYERS),
) -> DataFrame:
    """Stream a live topic into the database's medallion layers, starting at the latest offset.

    If ``data_dir`` is a ``kafka://`` URL, the job consumes that topic until stopped. If it is a
    directory, the job simulates a live run: the queries start on an empty source, the archive is
    replayed into it, and they stop once caught up. Without ``jdbc_url``, tables are written as
    Parquet to ``warehouse_dir``, which always holds the checkpoints. Returns a summary per table.
    """
    tables = [table for layer in layers.split(",") for table in LAYERS[layer]]
    parquet_warehouse = ParquetWarehouse(spark, warehouse_dir)
    warehouse = JdbcWarehouse(spark, jdbc_url) if jdbc_url else parquet_warehouse
    if is_topic(data_dir):
        runner = Runner.beside(parquet_warehouse, continuous=True, source=data_dir)
        await_all(
            start_layers(Topic.at(data_dir).stream(spark), warehouse, runner, tables)
        )
        return summarize_tables(warehouse, tables)

    replay = Replay(parquet_warehouse, "rehearsal", data_dir, MESSAGES, min_spans=1)
    zero_interval_runner = replace(replay.runner(continuous=True), interval="0 seconds")
    queries = start_layers(replay.stream(), warehouse, zero_interval_runner, tables)
    try:
        while replay.release_next():
            for query in queries:
                query.processAllAvailable()
    finally:
        stop_all(queries)
    return summarize_tables(warehouse, tables)


def relational_warehouse_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    jdbc_url: str | None = None,
    check_only: bool = False,
) -> DataFrame:
    """Report the warehouse's row counts, latest facts, current prices and headline metrics.

    The topic's backlog is ingested first; set ``check_only`` if a running job already handles that.
    Without ``jdbc_url``, the Parquet tables in ``warehouse_dir`` are used.
    """
    parquet_warehouse = ParquetWarehouse(spark, warehouse_dir)
    warehouse = JdbcWarehouse(spark, jdbc_url) if jdbc_url else parquet_warehouse
    if not check_only:
        runner = Runner.beside(parquet_warehouse, source=data_dir)
        await_all(start_layers(stream_messages(spark, data_dir), warehouse, runner))
    return collect_warehouse_checks(warehouse)


def collect_warehouse_checks(warehouse: Warehouse) -> DataFrame:
    """Return one row of ``check``, ``item``, ``time`` and ``value`` per warehouse metric.

    The value is a table's row count, a recent fact's mean power, a price, or a tile metric.
    Includes the five latest facts and all current prices, each numbered from newest to oldest.
    """
    facts = warehouse.read(MINUTE_FACTS)
    prices = warehouse.read(PRICE_SNAPSHOTS)
    tile_metrics = explode_records(
        {
            "item": F.concat("scope", F.lit(f".{name}")),
            "value": F.col(name).cast("double"),
        }
        for name in TILES.columns
        if name != "scope"
    )
    latest_facts = take_numbered_rows(
        facts.select(MINUTE, "avg_power_kw"), PREVIEW_ROWS, [MINUTE]
    )
    checks = {
        "layer_rows": summarize_tables(warehouse).select(
            "table_name", "last_time", "row_count"
        ),
        "newest_facts": latest_facts,
        "current_prices": _read_current_prices(prices),
        "headline": build_headline_tiles(facts)
        .select(tile_metrics)
        .select("item", F.lit(None), "value"),
    }
    checks_table = Table(
        "checks",
        {
            "check": "string",
            "item": "string",
            "time": TIMESTAMP_TYPE,
            "value": "double",
        },
    )
    return union_all(
        checks_table.conform(df.select(F.lit(name), "*").toDF(*checks_table.columns))
        for name, df in checks.items()
    )


def _read_current_prices(prices: DataFrame) -> DataFrame:
    """Return the current prices, numbered from newest to oldest.

    They are materialized first because a running stream may append rows during numbering.
    """
    order_by = ["effective_date", "price_value"]
    current_prices = materialize(prices.where("is_current").select(*order_by))
    row_num_desc = current_prices.count() + 1 - F.col("serial")
    return with_sequence_number(current_prices, order_by, "serial").select(
        row_num_desc.alias("row_num"), *order_by
    )
