"""Daily incremental loads of the minute facts.

Averages aren't additive, so each increment stores partial sums and counts per minute. Reloading an
increment overwrites its partial aggregates, so it is safe whether or not the day has new readings.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import minute_id
from voltlake.operators.facts import (
    PARTIAL_METRICS,
    finalize_metrics,
    merge_partial_metrics,
    partial_metric_aggregates,
    aggregate_per_minute,
)
from voltlake.schemas import MINUTE, TIMESTAMP_TYPE
from voltlake.session import materialize
from voltlake.sinks.layers import MINUTE_FACTS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.feeds import read_readings

RUNNING_FACTS = Table(
    "fact_running_totals",
    {MINUTE: TIMESTAMP_TYPE, "load_date": "date", **PARTIAL_METRICS},
    key=(MINUTE, "load_date"),
    date_sql=MINUTE,
    per_load=True,
    regroup=False,
)
LOAD_LOG = Table(
    "loaded_increments",
    {"load_date": "date", "minutes": "bigint", "readings": "bigint"},
    key=("load_date",),
)


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    through: date = date.max,
) -> DataFrame:
    """Merge the readings into the stored minute facts, with one increment per arrival date.

    Each date up to and including ``through`` is loaded unless its reading count in the load log
    matches the archive. A partially loaded day is therefore reloaded by the next run.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    readings = read_readings(spark, data_dir, "event_time")
    dated_readings = readings.withColumn("load_date", F.to_date("received_at"))
    # Pass dates through Python as strings so that calendar rebasing can't shift them.
    if pending_dates := _get_pending_dates(
        warehouse, dated_readings.where(F.col("load_date") <= str(through))
    ):
        _load_increments(warehouse, dated_readings, pending_dates)
    return _merge_partial_facts(warehouse.read(RUNNING_FACTS))


def _get_pending_dates(warehouse: ParquetWarehouse, readings: DataFrame) -> list[str]:
    warehouse.recover(LOAD_LOG)
    source_counts = readings.groupBy("load_date").agg(F.count("*").alias("readings"))
    changed = source_counts.join(
        warehouse.read(LOAD_LOG), ["load_date", "readings"], "left_anti"
    )
    dates = changed.orderBy("load_date").select(F.col("load_date").cast("string"))
    return [load_date for (load_date,) in dates.collect()]


def _load_increments(
    warehouse: ParquetWarehouse, readings: DataFrame, dates: list[str]
) -> None:
    """Load all given dates in one scan, using a range filter for Parquet predicate pushdown."""
    in_date_range = F.col("received_at").between(
        dates[0], f"{dates[-1]} 23:59:59.999999"
    )
    pending = readings.where(in_date_range & F.col("load_date").isin(dates))
    partial_facts = materialize(
        aggregate_per_minute(pending, *partial_metric_aggregates(), by=["load_date"])
    )
    for load_date in dates:
        warehouse.append(
            RUNNING_FACTS,
            partial_facts.where(F.col("load_date") == load_date),
            load_date,
        )

    affected = warehouse.read_beside(RUNNING_FACTS, partial_facts).join(
        partial_facts, MINUTE, "left_semi"
    )
    warehouse.upsert(
        MINUTE_FACTS,
        _merge_partial_facts(affected).withColumn("time_id", minute_id(MINUTE)),
    )
    totals = F.count("*").alias("minutes"), F.sum("event_count").alias("readings")
    warehouse.upsert(LOAD_LOG, partial_facts.groupBy("load_date").agg(*totals))


def _merge_partial_facts(partial_facts: DataFrame) -> DataFrame:
    load_aggregates = F.count("*").cast("int").alias("load_count"), F.max(
        "load_date"
    ).alias("last_load_date")
    merged = partial_facts.groupBy(MINUTE).agg(
        *merge_partial_metrics(), *load_aggregates
    )
    return merged.select(MINUTE, *finalize_metrics(), "load_count", "last_load_date")
