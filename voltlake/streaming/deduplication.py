"""Deduplicate readings by device and event time, no matter how late the duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.common import all_not_null
from voltlake.functions.validity import is_valid
from voltlake.operators.ranking import top_per_key
from voltlake.schemas import SCHEMAS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.streaming.runner import MicroBatch, Runner

UNIQUE_READINGS = Table(
    "silver_unique_readings",
    SCHEMAS["meter_readings"],
    key=("event_time", "device_id"),
    date_sql="event_time",
    by_hour=True,
    per_load=True,
)


def start_deduplication(
    readings_df: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> StreamingQuery:
    """Start a query that appends valid, timestamped readings whose key is not yet in the table.

    The target table serves as the deduplication state: a watermark would evict keys, and a state
    store without one would grow unbounded. Each batch only reads keys from its own hourly
    partitions and time ranges.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        deduplicated_df = top_per_key(
            batch_df, UNIQUE_READINGS.key, ["reading_id"], 1, "copy"
        )
        warehouse.insert_missing(UNIQUE_READINGS, deduplicated_df)

    valid_df = readings_df.where(is_valid() & all_not_null("event_time"))
    return runner.start(UNIQUE_READINGS.name, valid_df, process_batch)
