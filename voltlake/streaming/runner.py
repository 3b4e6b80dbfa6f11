"""Helpers for starting, naming and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltlake.filesystem import Location
from voltlake.session import overridden
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.feeds import canonical_source_id

# Trigger interval at which a continuously running query writes and checkpoints.
CHECKPOINT_SECONDS = 10
MIN_STATE_PARTITIONS = 2
CORES_PER_STATE_PARTITION = 32


class MicroBatch(NamedTuple):
    """Identifies one micro-batch of a stream. Its name is unique and stable across retries."""

    stream_id: str
    batch_id: int

    @property
    def name(self) -> str:
        """A path-safe identifier for this micro-batch."""
        return f"{self.stream_id}-{self.batch_id}"


BatchWriter = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class Runner:
    """Runs streaming queries with checkpoint locations under ``checkpoints``.

    A query either runs continuously, one micro-batch per ``interval``, or stops after processing
    all available data. If ``source`` is set, the checkpoint is tied to it, because the query would
    treat all data from a different source as new and double-count it.
    """

    checkpoints: str
    continuous: bool = False
    interval: str = f"{CHECKPOINT_SECONDS} seconds"
    source: str | None = None

    @classmethod
    def beside(
        cls,
        warehouse: ParquetWarehouse,
        continuous: bool = False,
        source: str | None = None,
    ) -> "Runner":
        """Create a runner that stores its checkpoints under the warehouse root."""
        return cls(f"{warehouse.root}/_checkpoints", continuous, source=source)

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.continuous
            else {"availableNow": True}
        )

    def claim(self, spark: SparkSession, name: str) -> None:
        """Record the source in the checkpoint, raising if a different one is already recorded."""
        if self.source is not None:
            source = canonical_source_id(spark, self.source)
            saved_source = Location(spark, f"{self.checkpoints}/{name}/source").settle(
                source
            )
            if saved_source != source:
                raise ValueError(
                    f"{name} is loaded from {saved_source}; it can't resume from {source}."
                )

    def writer(self, name: str, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the trigger and checkpoint location set, but no sink."""
        self.claim(stream.sparkSession, name)
        checkpoint = f"{self.checkpoints}/{name}"
        writer = stream.writeStream.queryName(checkpoint).option(
            "checkpointLocation", checkpoint
        )
        return writer.trigger(**self.trigger)

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume a query. After a crash, ``write_batch`` receives the last batch again."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, MicroBatch(stream_id, batch_id))

        return (
            self.writer(name, stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def start_totals(
        self, name: str, totals: DataFrame, write_batch: BatchWriter, output_mode: str
    ) -> StreamingQuery:
        """Like :meth:`start`, for low-cardinality aggregations such as per-minute totals.

        Each state store partition commits files on every batch, so this uses far fewer shuffle
        partitions than the session default, which is sized for shuffling events.
        """
        spark = totals.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = max(
            MIN_STATE_PARTITIONS, num_cores // CORES_PER_STATE_PARTITION
        )
        with overridden(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
            return self.start(name, totals, write_batch, output_mode)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop the queries. Each can be resumed from its checkpoint."""
    for query in queries:
        query.stop()
