"""Read and write the live topic using Spark's Kafka connector (``spark-sql-kafka-0-10``)."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.session import configure_session

CONNECTOR = "kafka"
DEVICE_HEADER = "device_id"
BATCH_MESSAGES_PER_CORE = 1_000_000


def is_topic(uri: str) -> bool:
    """Return whether the URI refers to a Kafka topic rather than a directory."""
    return uri.startswith("kafka://")


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its connection options."""

    name: str
    options: Mapping[str, str]

    @classmethod
    def at(cls, uri: str) -> "Topic":
        """Parse a ``kafka://servers/name`` URI with an optional ``?option=value&...`` query."""
        _, servers, path, query, _ = urlsplit(uri)
        name = path.strip("/")
        if not (is_topic(uri) and servers and name):
            raise ValueError(
                "The topic's address is not of the form kafka://servers/name."
            )
        return cls(name, {"kafka.bootstrap.servers": servers, **dict(parse_qsl(query))})

    def read_options(self, num_cores: int) -> dict[str, str]:
        """Return reader options for ``num_cores``. New streams default to the latest offsets."""
        return {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "includeHeaders": "true",
            # A topic has fewer partitions than a cluster has cores, and they may be skewed.
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * BATCH_MESSAGES_PER_CORE),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic using the schema of the archived message log."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            configure_session(spark)
            .readStream.format(CONNECTOR)
            .options(**options)
            .load()
        )

    def send(self, messages_df: DataFrame) -> None:
        """Publish rows with ``device_id`` and ``payload`` columns, with at-least-once delivery."""
        writer = to_kafka_records(messages_df).write.format(CONNECTOR).mode("append")
        writer.options(topic=self.name, **self.options).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    device_headers = F.filter("headers", lambda header: header["key"] == DEVICE_HEADER)
    device_id_bytes = F.try_element_at(device_headers, F.lit(-1))["value"]
    return records_df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        device_id_bytes.cast("string").try_cast("bigint").alias("device_id"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, unkeyed so a busy device can't create a hot partition."""
    device_id_bytes = F.col("device_id").cast("string").cast("binary")
    header = F.struct(F.lit(DEVICE_HEADER).alias("key"), device_id_bytes.alias("value"))
    return messages_df.select(
        F.col("payload").cast("binary").alias("value"), F.array(header).alias("headers")
    )
