"""Fault-injection scenario showing that the medallion layers recover from a stop and a crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.joins import join_nullsafe
from voltlake.schemas import MESSAGES, MINUTE
from voltlake.sinks.layers import BRONZE, MINUTE_FACTS, SILVER
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.streaming.layers import start_layers
from voltlake.streaming.replay import Replay
from voltlake.streaming.runner import Runner, await_all, stop_all

RECOVERY_TEST_TABLES = (BRONZE, SILVER, MINUTE_FACTS)


class PlannedCrash(RuntimeError):
    """Raised to fail a query after it writes a micro-batch but before the checkpoint commit."""


class CrashingWarehouse(ParquetWarehouse):
    """Warehouse that completes a query's first write, then raises :class:`PlannedCrash`."""

    def append(self, table: Table, df: DataFrame, load_id: str) -> None:
        super().append(table, df, load_id)
        raise PlannedCrash(table.name)

    def upsert(self, table: Table, df: DataFrame) -> None:
        super().upsert(table, df)
        raise PlannedCrash(table.name)


def medallion_restart_recovery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load bronze, silver and facts across a stop and a crash, and return daily totals.

    The first run stops after the oldest chunk of the topic. The second writes the next chunk and
    crashes before the checkpoint commit. The third runs to completion. If no events were lost or
    duplicated, ``fact_events`` equals ``bronze_rows`` for every non-null date.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    replay = Replay(warehouse, "drill", data_dir, MESSAGES)
    runner = replay.runner()

    replay.release_next()
    await_all(start_layers(replay.stream(), warehouse, runner, RECOVERY_TEST_TABLES))
    replay.release_next()
    _run_until_crash(replay.stream(), warehouse, runner)
    for messages in replay.steps():
        await_all(start_layers(messages, warehouse, runner, RECOVERY_TEST_TABLES))
    return _compute_daily_totals(warehouse)


def _run_until_crash(
    messages: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> None:
    crashing_warehouse = CrashingWarehouse(warehouse.spark, warehouse.root)
    queries = start_layers(messages, crashing_warehouse, runner, RECOVERY_TEST_TABLES)
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                stop_all(queries)
                raise


def _compute_daily_totals(warehouse: ParquetWarehouse) -> DataFrame:
    def group_by_date(table: Table, time_column: str) -> GroupedData:
        return warehouse.read(table).groupBy(F.to_date(time_column).alias("event_date"))

    bronze = group_by_date(BRONZE, "ingestion_timestamp").agg(
        F.count("*").alias("bronze_rows")
    )
    silver = group_by_date(SILVER, "event_timestamp").agg(
        F.count("*").alias("silver_rows"), F.sum("power_kw").alias("silver_power_kw")
    )
    facts = group_by_date(MINUTE_FACTS, MINUTE).agg(
        F.count("*").alias("fact_rows"), F.sum("event_count").alias("fact_events")
    )
    count_columns = ["bronze_rows", "silver_rows", "fact_rows", "fact_events"]
    daily_totals = join_nullsafe(bronze, silver, ["event_date"], "left").join(
        facts, "event_date", "left"
    )
    return daily_totals.fillna(0, count_columns).select(
        "event_date", *count_columns, "silver_power_kw"
    )
