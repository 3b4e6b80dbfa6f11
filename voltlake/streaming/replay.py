"""Replay an archived table into a streaming job in arrival order.

Archive files are unordered, but watermarks and per-device state depend on arrival order. A replay
range-partitions the table by ``received_at`` into spans with roughly equal row counts and moves
them one at a time into a landing directory that the job reads. Span size only limits batch size:
job results must not depend on span boundaries.
"""

import json
import math
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.filesystem import Location
from voltlake.functions.clock import epoch_micros
from voltlake.schemas import SCHEMAS, to_ddl
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources import archive
from voltlake.streaming.runner import CHECKPOINT_SECONDS, MicroBatch, Runner

SPAN = "span"
SPAN_ROWS_PER_CORE = 20_000_000
# Number of span IDs reserved for each replay run.
SPANS_PER_RUN = 1_000_000


class Replay:
    """A resumable replay of one archived table, stored per consumer under the warehouse root.

    On restart, it resumes where it stopped and then picks up new archive files. Specify ``columns``
    to avoid copying unused columns, which are then read as nulls. The ``admit`` callback receives
    all new rows of a run in a single batch and returns the rows to replay.
    """

    def __init__(
        self,
        warehouse: ParquetWarehouse,
        consumer: str,
        data_dir: str,
        table: str,
        columns: Sequence[str] = ("*",),
        min_spans: int = 2,
        admit: Callable[[DataFrame, MicroBatch], DataFrame] = lambda df, _: df,
    ):
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._admit = admit
        self._folder = f"{warehouse.root}/_replays/{consumer}"
        self._spark = warehouse.spark
        self._table = table
        self._min_spans = min_spans
        self._waiting, self._landing = (
            f"{self._folder}/waiting",
            f"{self._folder}/landing",
        )
        Location(self._spark, self._landing).make_folder()
        archive_stream = archive.stream_table(
            self._spark, data_dir, table, at_once=True
        )
        self._unseen = archive_stream.select(
            *columns, epoch_micros("received_at").alias("_arrival")
        )
        self._take_unseen_files()

    def stream(self) -> DataFrame:
        """Stream the released rows. Batches never split a span, since its files are unordered."""
        return archive.create_stream_reader(self._spark, self._table).parquet(
            f"{self._landing}/*"
        )

    def runner(self, continuous: bool = False) -> Runner:
        """Create a runner for the queries that consume this replay."""
        return Runner.beside(self._warehouse, continuous, source=self._landing)

    def released(self) -> DataFrame:
        """Return all rows released so far as a batch DataFrame."""
        return self._spark.read.schema(to_ddl(SCHEMAS[self._table])).parquet(
            f"{self._landing}/*"
        )

    def release_next(self) -> bool:
        """Move the oldest pending span to the landing directory, or return False if none remain."""
        names = Location(self._spark, self._waiting).children()
        span_ids = [
            int(name.removeprefix(f"{SPAN}="))
            for name in names
            if name.startswith(SPAN)
        ]
        if not span_ids:
            return False
        oldest_span = Location(self._spark, f"{self._waiting}/{SPAN}={min(span_ids)}")
        oldest_span.move_to(Location(self._spark, f"{self._landing}/{min(span_ids)}"))
        return True

    def steps(self, continuous: bool = False) -> Iterator[DataFrame]:
        """Yield the stream after each span is released, and always at least once.

        If ``continuous`` is set, keep polling for new archive files after the last span.
        """
        self.release_next()
        yield self.stream()
        while True:
            while self.release_next():
                yield self.stream()
            if not continuous:
                return
            time.sleep(CHECKPOINT_SECONDS)
            self._take_unseen_files()

    def _take_unseen_files(self) -> None:
        runner = Runner(self._folder, source=self._data_dir)
        runner.start("progress", self._unseen, self._cut_into_spans).awaitTermination()

    def _cut_into_spans(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        row_count = batch_df.count()
        if not row_count:
            return
        rows_per_span = SPAN_ROWS_PER_CORE * self._spark.sparkContext.defaultParallelism
        num_spans = max(self._min_spans, math.ceil(row_count / rows_per_span))
        percentiles = [i / num_spans for i in range(1, num_spans + 1)]
        *bounds, _ = batch_df.select(
            F.percentile_approx("_arrival", percentiles)
        ).first()[0]
        # Approximate percentiles vary, so persist them: a retry must overwrite the same spans.
        bounds_file = Location(
            self._spark, f"{self._folder}/borders/{micro_batch.batch_id}"
        )
        bounds = F.lit(json.loads(bounds_file.settle(json.dumps(bounds)))).cast(
            "array<bigint>"
        )
        span_index = F.size(F.filter(bounds, lambda bound: bound < F.col("_arrival")))
        span_id = micro_batch.batch_id * SPANS_PER_RUN + span_index.cast("bigint")
        filtered = self._admit(batch_df, micro_batch)
        writer = (
            filtered.withColumn(SPAN, span_id).drop("_arrival").write.partitionBy(SPAN)
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._waiting
        )
