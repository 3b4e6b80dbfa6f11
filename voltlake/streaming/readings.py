"""Decode topic messages into typed readings with the schema that downstream reports expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.schemas import SCHEMAS
from voltlake.sources.archive import table_path
from voltlake.sources.payloads import decode_messages
from voltlake.streaming.runner import Runner

# Low bits of a reading ID that hold the offset. The high bits hold one of up to 32,768 partitions.
OFFSET_BITS = 48


def decode_readings(messages: DataFrame) -> DataFrame:
    """Convert decodable messages to readings, deriving IDs from the Kafka partition and offset."""
    reading_id = F.col("kafka_partition") * F.lit(2**OFFSET_BITS) + F.col(
        "kafka_offset"
    )
    events = decode_messages(messages).withColumn("reading_id", reading_id)
    return events.select(*SCHEMAS["meter_readings"])


def start_reading_archive(
    messages: DataFrame, folder: str, runner: Runner
) -> StreamingQuery:
    """Append each reading exactly once to the ``meter_readings`` table in ``folder``."""
    writer = runner.writer("meter_readings", decode_readings(messages))
    return writer.format("parquet").start(table_path(folder, "meter_readings"))
