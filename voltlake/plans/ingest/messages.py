"""Jobs that decode archived Kafka messages and track decoding failures."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltlake.errors import IntegrityError
from voltlake.functions.common import all_not_null
from voltlake.functions.validity import VALIDATED_COLUMNS, is_valid
from voltlake.schemas import MEASUREMENTS
from voltlake.sinks.layers import KAFKA_POSITION_COLUMNS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import read_messages, read_table
from voltlake.sources.feeds import stream_messages
from voltlake.sources.payloads import decode_messages, parse_messages, rejection_reason
from voltlake.streaming.monitoring import LATEST_TOTALS, start_ingest_totals
from voltlake.streaming.readings import start_reading_archive
from voltlake.streaming.runner import Runner

DEAD_LETTERS = Table(
    "dead_letters",
    {
        **KAFKA_POSITION_COLUMNS,
        "device_id": "bigint",
        "reason": "string",
        "payload": "string",
    },
    key=tuple(KAFKA_POSITION_COLUMNS),
)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived messages into typed rows.

    Payloads that aren't a single, strictly valid JSON object are skipped, and missing or mistyped
    fields become null, so malformed input never fails the job.
    """
    events = decode_messages(read_messages(spark, data_dir))
    return events.select(*KAFKA_POSITION_COLUMNS, "event_time", *MEASUREMENTS)


def reading_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Stream the topic into the warehouse's ``meter_readings`` table as typed readings.

    The warehouse directory can then be passed as ``data_dir`` to reports that use readings.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    messages = stream_messages(spark, data_dir)
    start_reading_archive(messages, warehouse.root, runner).awaitTermination()
    return read_table(spark, warehouse.root, "meter_readings")


def message_dead_letters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each undecodable message and its rejection reason to the dead-letter table.

    Raises ``IntegrityError`` unless the decoded and dead-letter counts add up to the input count.
    """
    observation = Observation()
    parsed = parse_messages(read_messages(spark, data_dir), columns=()).observe(
        observation,
        F.count("*").alias("messages"),
        F.count_if("is_decoded").alias("decoded"),
    )
    rejected = parsed.where(~F.col("is_decoded"))
    dead_letters = ParquetWarehouse(spark, warehouse_dir).store(
        DEAD_LETTERS, rejected.withColumn("reason", rejection_reason(F.col("payload")))
    )
    expected_count = observation.get["messages"] - observation.get["decoded"]
    stored_count = dead_letters.count()
    if stored_count != expected_count:
        raise IntegrityError(
            f"{expected_count} messages don't decode, but {stored_count} are set aside."
        )
    return dead_letters


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages accepted and rejected by each layer, per arrival date.

    Bronze accepts decodable messages. Of those, silver accepts the valid ones and gold accepts
    the ones with an event time.
    """
    is_decoded = F.col("is_decoded")
    has_event_time = all_not_null("event_time")
    parsed = parse_messages(read_messages(spark, data_dir), VALIDATED_COLUMNS)
    return parsed.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("messages"),
        F.count_if(~is_decoded).alias("skipped"),
        F.count_if(is_decoded).alias("bronze_rows"),
        F.count_if(is_valid()).alias("silver_rows"),
        F.count_if(is_decoded & ~is_valid()).alias("rejected_rows"),
        F.count_if(has_event_time).alias("gold_events"),
        F.count_if(is_decoded & ~has_event_time).alias("untimed_rows"),
    )


def quality_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Track total, skipped and invalid message counts per Kafka partition.

    Records the running totals after every micro-batch and returns the latest ones.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    messages = stream_messages(spark, data_dir)
    start_ingest_totals(messages, warehouse, runner).awaitTermination()
    return warehouse.read(LATEST_TOTALS).drop("batch_id")
