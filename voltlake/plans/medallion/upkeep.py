"""Small-file compaction and data profiling for the medallion layers."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import optimizer_barrier, explode_records
from voltlake.operators.joins import join_nullsafe, union_all
from voltlake.plans.medallion.streams import bronze_ingest_stream
from voltlake.schemas import MESSAGES, to_ddl
from voltlake.session import materialize
from voltlake.sinks.layers import BRONZE, PRICE_SNAPSHOTS, SILVER, TIME_DIMENSION
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.broker import is_topic
from voltlake.streaming.deduplication import UNIQUE_READINGS
from voltlake.streaming.devices import CLASSIFIED_SAMPLES
from voltlake.streaming.layers import BRONZE_FIELDS, start_layers
from voltlake.streaming.minutes import CLOSED_MINUTES
from voltlake.streaming.monitoring import INGEST_TOTALS
from voltlake.streaming.replay import Replay
from voltlake.streaming.runner import await_all

# Tables that accumulate new files with every micro-batch.
APPENDED_TABLES = (
    BRONZE,
    SILVER,
    TIME_DIMENSION,
    PRICE_SNAPSHOTS,
    CLOSED_MINUTES,
    UNIQUE_READINGS,
    CLASSIFIED_SAMPLES,
    INGEST_TOTALS,
)
NUMERIC_MEMBERS = ",".join(name for name in BRONZE_FIELDS if name != "fault_indicator")
MIN_BATCHES = 3


def layer_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    compact_only: bool = False,
    before: date | None = None,
) -> DataFrame:
    """Stream the topic into bronze and silver in several batches, then compact each date partition.

    With ``compact_only``, ingestion is skipped and the existing append tables are compacted; stop
    their streams while this runs. Use ``before`` to exclude partitions still receiving data.
    Returns row counts per layer and date, with file counts before and after compaction.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    if not compact_only:
        replay = Replay(warehouse, "batches", data_dir, MESSAGES, min_spans=MIN_BATCHES)
        for messages in replay.steps():
            await_all(
                start_layers(messages, warehouse, replay.runner(), (BRONZE, SILVER))
            )

    keys = ["table_name", "event_date"]
    file_count = F.count_distinct("file")
    stats_before = materialize(
        _read_layer_rows(warehouse).groupBy(keys).agg(file_count.alias("files_before"))
    )
    compact_layers(warehouse, before)
    stats_after = (
        _read_layer_rows(warehouse)
        .groupBy(keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("power_kw").alias("total_power_kw"),
            file_count.alias("files_after"),
        )
    )
    joined = join_nullsafe(stats_after, stats_before, keys, "inner")
    return joined.select(*stats_after.columns[:-1], "files_before", "files_after")


def compact_layers(warehouse: ParquetWarehouse, before: date | None = None) -> None:
    """Compact the small files of every append table that exists in the warehouse."""
    for table in APPENDED_TABLES:
        warehouse.compact(table, before)


def bronze_json_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    members: str = NUMERIC_MEMBERS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Profile the completeness and value range of bronze JSON fields per day.

    The topic is ingested first, unless ``data_dir`` is a warehouse with an existing bronze table.
    ``members`` is a comma-separated list of field names. ``start`` and ``end`` limit the scan to
    the matching date partitions.
    """
    warehouse = ParquetWarehouse(spark, data_dir)
    if is_topic(data_dir) or not warehouse.exists(BRONZE):
        warehouse = ParquetWarehouse(spark, warehouse_dir)
        bronze_ingest_stream(spark, data_dir, warehouse.root)
    bronze = warehouse.read_range(BRONZE, start, end)

    field_names = list(dict.fromkeys(members.split(",")))
    documents = bronze.select(
        F.to_date("ingestion_timestamp").alias("event_date"),
        optimizer_barrier(_parse_json_fields(*field_names)).alias("document"),
    )
    profiles = (_profile_field(name, F.col("document")[name]) for name in field_names)
    return documents.groupBy("event_date").agg(explode_records(profiles))


def _parse_json_fields(*field_names: str) -> Column:
    return F.from_json("raw_data", to_ddl(dict.fromkeys(field_names, "double")))


def _profile_field(field_name: str, value: Column) -> dict[str, Column]:
    return {
        "member": F.lit(field_name),
        "documents": F.count("*"),
        "null_count": F.count("*") - F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.avg(value),
    }


def _read_layer_rows(warehouse: ParquetWarehouse) -> DataFrame:
    """Return the table name, time, date, power and source file of each bronze and silver row."""
    power_columns = [
        (BRONZE, _parse_json_fields("power_kw")["power_kw"]),
        (SILVER, F.col("power_kw")),
    ]
    return union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.date_sql).alias("time"),
            F.to_date(table.date_sql).alias("event_date"),
            power.alias("power_kw"),
            F.input_file_name().alias("file"),
        )
        for table, power in power_columns
    )
