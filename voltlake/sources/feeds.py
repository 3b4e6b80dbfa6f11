"""Shared readers for the three input feeds: messages, meter readings and sensor samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltlake.filesystem import Location
from voltlake.functions.common import all_not_null
from voltlake.functions.validity import is_valid
from voltlake.operators.timeline import Timeline
from voltlake.schemas import MESSAGES
from voltlake.sources.archive import read_table, stream_table
from voltlake.sources.broker import Topic, is_topic

DEVICE_KEY = ("device_id",)
# Sort keys for readings: by ingestion time, and by event time from the device's clock.
ARRIVAL_ORDER = ("received_at", "reading_id")
EVENT_ORDER = ("event_time", "reading_id")


def stream_messages(spark: SparkSession, source: str) -> DataFrame:
    """Stream messages from a Kafka topic or an archive directory."""
    if is_topic(source):
        return Topic.at(source).stream(spark)
    return stream_table(spark, source, MESSAGES)


def canonical_source_id(spark: SparkSession, source: str) -> str:
    """Return the source's canonical URI, without options that may change or contain secrets."""
    return (
        source.partition("?")[0] if is_topic(source) else Location(spark, source).uri()
    )


def read_readings(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read meter readings with non-null ``required_cols``, including invalid readings."""
    return read_table(spark, data_dir, "meter_readings").where(
        all_not_null(*required_cols)
    )


def valid_readings(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read meter readings that pass validation and have non-null ``required_cols``."""
    return read_readings(spark, data_dir, *required_cols).where(is_valid())


def build_reading_timeline(
    spark: SparkSession, data_dir: str, order_cols: Sequence[str]
) -> Timeline:
    """Build a per-device timeline sorted by ``order_cols``. Null device IDs form one group."""
    return Timeline.of(read_readings(spark, data_dir), DEVICE_KEY, order_cols)


def read_distinct_samples(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``sample_id`` and the given columns of the sensor samples, dropping duplicates."""
    return (
        read_table(spark, data_dir, "sensor_samples")
        .select("sample_id", *columns)
        .distinct()
    )


def build_sample_timeline(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> Timeline:
    """Build a per-device timeline of distinct samples with non-null time and ``required_cols``."""
    samples_df = read_table(spark, data_dir, "sensor_samples")
    timeline = Timeline.of(samples_df, DEVICE_KEY, ["sampled_at", "sample_id"])
    return timeline.where(all_not_null("sampled_at", *required_cols)).one_per_position()
