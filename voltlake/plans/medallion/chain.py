"""Chained batch loads of the medallion layers, each built from the previous stored layer.

Unlike the streaming pipeline, whose gold layer counts every event, this gold layer aggregates only
valid, deduplicated events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.validity import failed_rules, is_valid
from voltlake.operators.facts import build_minute_facts
from voltlake.schemas import MEASUREMENTS, TIMESTAMP_TYPE
from voltlake.sinks.layers import MINUTE_FACTS, MINUTE_TOTALS, KAFKA_POSITION_COLUMNS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import read_messages
from voltlake.sources.payloads import decode_messages
from voltlake.streaming.layers import LAYER_COLUMNS

# Identify payloads by SHA-256 digest so that downstream layers don't shuffle the full text.
_EVENT = {
    "device_id": "bigint",
    "payload_digest": "binary",
    "event_time": TIMESTAMP_TYPE,
    **{column: MEASUREMENTS[column] for column in LAYER_COLUMNS},
}

CHAINED_BRONZE = Table(
    "chained_bronze",
    {
        **KAFKA_POSITION_COLUMNS,
        "received_at": TIMESTAMP_TYPE,
        "payload": "string",
        **_EVENT,
    },
    key=tuple(KAFKA_POSITION_COLUMNS),
    date_sql="received_at",
    regroup=False,
)
CHAINED_SILVER = Table(
    "chained_silver",
    {**_EVENT, "received_at": TIMESTAMP_TYPE, "copies": "bigint"},
    key=("device_id", "payload_digest"),
    date_sql="event_time",
    regroup=False,
)
CHAINED_QUARANTINE = Table(
    "chained_quarantine",
    {**CHAINED_BRONZE.columns, "failed_rules": "string"},
    key=tuple(KAFKA_POSITION_COLUMNS),
)


def medallion_chained_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load bronze from the topic, silver from bronze and minute facts from silver.

    Each step overwrites its whole table, so the load is idempotent. Returns the minute facts.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    load_bronze(warehouse, read_messages(spark, data_dir))
    load_silver(warehouse)
    facts = warehouse.store(
        MINUTE_FACTS, build_minute_facts(warehouse.read(CHAINED_SILVER))
    )
    return facts.select(*MINUTE_TOTALS.columns)


def load_bronze(warehouse: ParquetWarehouse, messages: DataFrame) -> None:
    """Write every decodable message to bronze, with its raw payload and typed columns."""
    events = decode_messages(messages, LAYER_COLUMNS)
    digest = F.unhex(F.sha2("payload", 256))
    warehouse.store(CHAINED_BRONZE, events.withColumn("payload_digest", digest))


def load_silver(warehouse: ParquetWarehouse) -> None:
    """Deduplicate valid bronze events into silver and quarantine the rest with their failed rules."""
    bronze = warehouse.read(CHAINED_BRONZE)
    deduplicated = (
        bronze.where(is_valid())
        .groupBy(*_EVENT)
        .agg(F.min("received_at").alias("received_at"), F.count("*").alias("copies"))
    )
    warehouse.store(CHAINED_SILVER, deduplicated)
    rejected = bronze.where(~is_valid()).withColumn("failed_rules", failed_rules())
    warehouse.store(CHAINED_QUARANTINE, rejected)
