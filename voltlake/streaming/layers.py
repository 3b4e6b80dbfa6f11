"""Stream the bronze, silver and gold layers directly from the decoded topic.

At most two queries run, regardless of the number of tables. One decodes each micro-batch once for
all stateless tables. The other keeps per-minute aggregates in the state store, so an event updates
its minute no matter how late it arrives. The state holds one row per calendar minute, independent
of the number of devices.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.filesystem import Location
from voltlake.functions.validity import is_valid, quality_flag, quality_score
from voltlake.operators.facts import (
    METRIC_INPUTS,
    build_minute_facts,
    price_snapshots,
    time_dimension,
)
from voltlake.operators.joins import union_all
from voltlake.session import cached
from voltlake.sinks.layers import (
    BRONZE,
    MINUTE_FACTS,
    PRICE_SNAPSHOTS,
    SILVER,
    TIME_DIMENSION,
)
from voltlake.sinks.table import Table, Warehouse
from voltlake.sources.payloads import decode_messages, to_json_object
from voltlake.streaming.runner import MicroBatch, Runner

LAYERS = {
    "bronze": (BRONZE,),
    "silver": (SILVER,),
    "gold": (TIME_DIMENSION, PRICE_SNAPSHOTS, MINUTE_FACTS),
}
ALL_TABLES = tuple(table for tables in LAYERS.values() for table in tables)

# Maps each bronze JSON field, except the timestamp, to its source column.
BRONZE_FIELDS = {
    "voltage_v": "voltage_v",
    "current_a": "current_a",
    "power_kw": "power_kw",
    "solar_kw": "solar_kw",
    "wind_kw": "wind_kw",
    "fault_num": "fault_num",
    "fault_indicator": "fault_indicator",
    "temperature_c": "temperature_c",
    "humidity_%": "humidity_pct",
    "price": "price_gbp",
}
LAYER_COLUMNS = tuple(BRONZE_FIELDS.values())


def bronze_rows(events: DataFrame) -> DataFrame:
    """Serialize each decoded event to JSON, using its event time as the ingestion timestamp."""
    seconds = F.col("epoch_seconds")
    # A double outside the bigint range has no fractional part to truncate.
    whole_seconds = F.coalesce(
        seconds.try_cast("bigint").cast("variant"), seconds.cast("variant")
    )
    fields = {name: F.col(column) for name, column in BRONZE_FIELDS.items()}
    return events.withColumns(
        {
            "raw_data": to_json_object({"timestamp": whole_seconds, **fields}),
            "ingestion_timestamp": F.col("event_time"),
        }
    )


def silver_rows(events: DataFrame) -> DataFrame:
    """Return valid events with data quality columns, renamed to match the silver schema."""
    return (
        events.where(is_valid())
        .withColumns(
            {"data_quality_flag": quality_flag(), "quality_score": quality_score()}
        )
        .withColumnsRenamed(
            {"event_time": "event_timestamp", "humidity_pct": "humidity_perc"}
        )
    )


class _TableTransform(NamedTuple):
    """A stateless table's batch transformation and the input columns it requires."""

    rows: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    # True if each event produces its own row. Otherwise the key determines the whole row, so
    # an upsert only needs to insert missing keys.
    per_event: bool = False


_STATELESS_TRANSFORMS = {
    BRONZE.name: _TableTransform(bronze_rows, LAYER_COLUMNS, per_event=True),
    SILVER.name: _TableTransform(silver_rows, LAYER_COLUMNS, per_event=True),
    TIME_DIMENSION.name: _TableTransform(time_dimension, ()),
    PRICE_SNAPSHOTS.name: _TableTransform(price_snapshots, ("price_gbp",)),
}


def start_layers(
    messages: DataFrame,
    warehouse: Warehouse,
    runner: Runner,
    tables: Sequence[Table] = ALL_TABLES,
) -> list[StreamingQuery]:
    """Create any missing ``tables`` and start or resume the queries that load them.

    Checkpoints are tied to the set of tables and the source. Resuming bronze or silver as part of
    a different set, or any table from a different source, would double-count messages and raises
    ``ValueError``.
    """
    spark = messages.sparkSession
    stateless = [table for table in tables if table.name in _STATELESS_TRANSFORMS]
    name = _stream_name(stateless)
    append_only = {
        table.name for table in stateless if _STATELESS_TRANSFORMS[table.name].per_event
    }
    for checkpoint in Location(spark, runner.checkpoints).children():
        if checkpoint == name or (
            checkpoint == MINUTE_FACTS.name and MINUTE_FACTS in tables
        ):
            runner.claim(spark, checkpoint)
        elif append_only.intersection(checkpoint.split("-")):
            raise ValueError(
                f"This warehouse is loaded as {checkpoint}; it can't resume as {name}."
            )

    for table in tables:
        warehouse.create(table)
    queries = (
        [_start_facts(messages, warehouse, runner)] if MINUTE_FACTS in tables else []
    )
    if stateless:
        queries.append(_start_stateless(messages, warehouse, runner, stateless))
    return queries


def _stream_name(tables: Sequence[Table]) -> str:
    return "-".join(sorted(table.name for table in tables))


def _start_stateless(
    messages: DataFrame, warehouse: Warehouse, runner: Runner, tables: Sequence[Table]
) -> StreamingQuery:
    columns = {
        column
        for table in tables
        for column in _STATELESS_TRANSFORMS[table.name].columns
    }

    def write_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df) if len(tables) > 1 else nullcontext():
            for table in tables:
                transform = _STATELESS_TRANSFORMS[table.name]
                if transform.per_event:
                    warehouse.append(table, transform.rows(batch_df), micro_batch.name)
                else:
                    warehouse.insert_missing(table, transform.rows(batch_df))

    events = decode_messages(messages, columns).drop("payload")
    return runner.start(_stream_name(tables), events, write_batch)


def _start_facts(
    messages: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    return runner.start_totals(
        MINUTE_FACTS.name,
        build_minute_facts(decode_messages(messages, METRIC_INPUTS)),
        lambda updates, _: warehouse.upsert(MINUTE_FACTS, updates),
        output_mode="update",
    )


def summarize_tables(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Return the row count and earliest and latest timestamps of each stored layer table."""
    minute = F.make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0))
    time_columns = {
        BRONZE.name: F.col("ingestion_timestamp"),
        SILVER.name: F.col("event_timestamp"),
        TIME_DIMENSION.name: minute,
        PRICE_SNAPSHOTS.name: F.col("effective_date"),
        MINUTE_FACTS.name: F.col("aggregated_timestamp"),
    }
    return union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(time_columns[table.name]).alias("first_time"),
            F.max(time_columns[table.name]).alias("last_time"),
        )
        for table in tables
    )
