"""Streaming queries that monitor the power grid and ingestion health."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.clock import period_start
from voltlake.functions.common import all_not_null, percentage
from voltlake.functions.faults import BLACKOUT_RISK
from voltlake.functions.validity import VALIDATED_COLUMNS, is_valid
from voltlake.operators.joins import with_zone
from voltlake.schemas import TIMESTAMP_TYPE
from voltlake.session import cached
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.payloads import parse_messages
from voltlake.streaming.revisions import RevisionStore, with_revisions
from voltlake.streaming.runner import MicroBatch, Runner

ZONE_ALERTS = with_revisions(
    Table(
        "zone_alerts",
        {
            "grid_zone": "string",
            "alert_minute": TIMESTAMP_TYPE,
            "blackout_readings": "bigint",
            "first_event_time": TIMESTAMP_TYPE,
            "min_voltage_v": "double",
        },
        key=("grid_zone", "alert_minute"),
        date_sql="alert_minute",
    )
)

INGEST_TOTALS = Table(
    "ingest_totals",
    {
        "batch_id": "bigint",
        "kafka_partition": "int",
        "messages": "bigint",
        "skipped": "bigint",
        "invalid": "bigint",
        "error_rate_pct": "double",
        "last_offset": "bigint",
    },
    key=("batch_id", "kafka_partition"),
    per_load=True,
)
LATEST_TOTALS = replace(
    INGEST_TOTALS, name="ingest_totals_latest", key=("kafka_partition",), per_load=False
)


def _alert_aggregations() -> list[Column]:
    return [
        F.sum("blackout_readings").alias("blackout_readings"),
        F.min("first_event_time").alias("first_event_time"),
        F.min("min_voltage_v").alias("min_voltage_v"),
    ]


def zone_alerts(blackouts: DataFrame, meters: DataFrame) -> DataFrame:
    """Aggregate blackout-risk readings into one alert per zone and minute."""
    per_reading = blackouts.select(
        "device_id",
        period_start("minute", "event_time").alias("alert_minute"),
        F.lit(1).alias("blackout_readings"),
        F.col("event_time").alias("first_event_time"),
        F.col("voltage_v").alias("min_voltage_v"),
    )
    per_device = per_reading.groupBy("device_id", "alert_minute").agg(
        *_alert_aggregations()
    )
    return (
        with_zone(per_device, meters)
        .groupBy(*ZONE_ALERTS.key)
        .agg(*_alert_aggregations())
    )


def start_zone_alerts(
    readings: DataFrame, meters: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> StreamingQuery:
    """Maintain one alert for each zone and minute in which a device reports blackout risk.

    Alerts grow with the number of zones and minutes and can be updated indefinitely, so their
    running totals are kept in the table instead of the state store.
    """
    revision_store = RevisionStore(warehouse, ZONE_ALERTS)

    def write_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(zone_alerts(batch_df, meters)) as alerts:
            combined = revision_store.before(micro_batch, alerts).unionByName(alerts)
            revision_store.add(
                micro_batch,
                combined.groupBy(*ZONE_ALERTS.key).agg(*_alert_aggregations()),
            )

    blackouts = readings.where(
        all_not_null("event_time") & (F.col("fault_num") == BLACKOUT_RISK)
    )
    alert_inputs = blackouts.select("device_id", "event_time", "voltage_v")
    return runner.start(ZONE_ALERTS.name, alert_inputs, write_batch)


def ingest_totals(messages: DataFrame) -> DataFrame:
    """Compute total, skipped and invalid message counts and the error rate per Kafka partition."""
    is_decoded = F.col("is_decoded")
    totals = (
        parse_messages(messages, VALIDATED_COLUMNS)
        .groupBy("kafka_partition")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_decoded).alias("skipped"),
            F.count_if(is_decoded & ~is_valid()).alias("invalid"),
            F.max("kafka_offset").alias("last_offset"),
        )
    )
    error_count = F.col("skipped") + F.col("invalid")
    return totals.withColumn(
        "error_rate_pct", percentage(error_count, F.col("messages"))
    )


def start_ingest_totals(
    messages: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> StreamingQuery:
    """Append per-partition running totals after each batch and store the latest separately."""

    def write_batch(totals: DataFrame, micro_batch: MicroBatch) -> None:
        snapshot = totals.withColumn("batch_id", F.lit(micro_batch.batch_id))
        warehouse.append(
            INGEST_TOTALS, warehouse.store(LATEST_TOTALS, snapshot), micro_batch.name
        )

    return runner.start_totals(
        INGEST_TOTALS.name, ingest_totals(messages), write_batch, "complete"
    )
