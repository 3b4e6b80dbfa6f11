"""Compact the small files left by loads, one date partition of a table at a time.

Compacted rows are staged in a journal and validated before any partition is replaced. While a swap
is pending, readers read the affected partitions from the journal, and the next writer completes it.
"""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.errors import IntegrityError
from voltlake.filesystem import Location
from voltlake.schemas import to_ddl

LOAD_PARTITION = "partition_load"
# Load partition value that holds the rows of all compacted loads.
COMPACTED = "compacted"
# Placeholder partition for a table without date partitions; it resolves to the table root.
UNDATED = "undated"
TARGET_FILE_BYTES = 256 * 1024 * 1024
PARALLEL_SWAPS = 8
_PART = "part"
_STREAM_LOAD = re.compile(
    rf"{LOAD_PARTITION}=(?P<stream>[0-9a-f-]{{36}})-(?P<batch>\d+)"
)

Selection = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableCompactor:
    """Compacts the table in ``folder``; ``part_of_row`` maps each row to its partition name."""

    spark: SparkSession
    folder: str
    journal: str
    columns: Mapping[str, str]
    part_of_row: Column

    def is_scattered(self, partition: str) -> bool:
        """Return whether the partition has multiple loads, or more files than its size requires."""
        loads = self._loads(partition)
        if len(loads) != 1:
            return bool(loads)
        names = Location(self.spark, f"{self._path(partition)}/{loads[0]}").children()
        is_compacted = loads == [f"{LOAD_PARTITION}={COMPACTED}"]
        return not is_compacted and sum(
            n.endswith(".parquet") for n in names
        ) > self._files_for(partition)

    def rewrite(
        self, partitions: Sequence[str], row_filter: Selection | None = None
    ) -> None:
        """Compact each partition to its target file count, applying ``row_filter`` if given."""
        if not partitions:
            return
        df = self._read(*map(self._path, partitions))
        # Partition names contain characters that Spark would escape, so the journal uses indexes.
        index = F.array_position(F.lit(list(partitions)), self.part_of_row) - 1
        compacted_df = (
            (row_filter(df) if row_filter else df)
            .withColumn(_PART, index)
            .hint("rebalance", _PART)
        )
        _overwrite(compacted_df, _PART, f"{self.journal}/rows")
        staged_df = self._read(f"{self.journal}/rows")
        if row_filter is None and self._checksums(staged_df) != self._checksums(df):
            raise IntegrityError(f"Compacting {self.folder} would change its rows.")
        self._note_newest_loads(partitions)
        self._mark("_PENDING").settle(
            json.dumps({p: self._files_for(p) for p in partitions})
        )
        self.finish()

    def finish(self) -> None:
        """Complete any pending compaction by swapping in its staged partitions."""
        if pending := self._pending():
            with ThreadPoolExecutor(PARALLEL_SWAPS) as pool:
                list(
                    pool.map(self._swap, range(len(pending)), pending, pending.values())
                )
            self._mark("_PENDING").move_to(self._mark("_APPLIED"))

    def with_pending(self, paths: Mapping[str, str]) -> dict[str, str]:
        """Return the read path for each partition, using the journal where a swap is pending."""
        pending = {
            partition: self._copy(index)
            for index, partition in enumerate(self._pending())
        }
        unaffected = (
            {}
            if UNDATED in pending
            else {p: path for p, path in paths.items() if p not in pending}
        )
        return unaffected | {
            p: path
            for p, path in pending.items()
            if Location(self.spark, path).exists()
        }

    def parts_holding(self, load_id: str) -> list[str]:
        """Return the partitions a streaming load was compacted into, which a replay must skip."""
        return Location(self.spark, f"{self.journal}/merged/{load_id}").children()

    def _note_newest_loads(self, partitions: Sequence[str]) -> None:
        """Record each stream's latest load in the journal; older batches are never replayed."""
        batches = [
            (match["stream"], int(match["batch"]), partition)
            for partition in partitions
            for match in filter(
                None, map(_STREAM_LOAD.fullmatch, self._loads(partition))
            )
        ]
        latest_batch_ids = {
            stream_id: batch_id for stream_id, batch_id, _ in sorted(batches)
        }
        for stream_id, batch_id, partition in batches:
            if batch_id == latest_batch_ids[stream_id]:
                Location(
                    self.spark,
                    f"{self.journal}/merged/{stream_id}-{batch_id}/{partition}",
                ).make_folder()

    def _swap(self, index: int, partition: str, num_files: int) -> None:
        Location(self.spark, self._copy(index)).make_folder()
        df = self._read(self._copy(index)).coalesce(num_files)
        _overwrite(
            df.withColumn(LOAD_PARTITION, F.lit(COMPACTED)),
            LOAD_PARTITION,
            self._path(partition),
        )

    def _checksums(self, df: DataFrame) -> set[tuple]:
        checksum = F.sum(F.xxhash64(*self.columns).cast("decimal(38,0)"))
        return set(df.groupBy(self.part_of_row).agg(F.count("*"), checksum).collect())

    def _pending(self) -> dict[str, int]:
        marker = self._mark("_PENDING")
        return json.loads(marker.text()) if marker.exists() else {}

    def _files_for(self, partition: str) -> int:
        return (
            math.ceil(
                Location(self.spark, self._path(partition)).size() / TARGET_FILE_BYTES
            )
            or 1
        )

    def _loads(self, partition: str) -> list[str]:
        names = Location(self.spark, self._path(partition)).children()
        return [name for name in names if name.startswith(f"{LOAD_PARTITION}=")]

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def _path(self, partition: str) -> str:
        return self.folder if partition == UNDATED else f"{self.folder}/{partition}"

    def _copy(self, index: int) -> str:
        return f"{self.journal}/rows/{_PART}={index}"

    def _mark(self, state: str) -> Location:
        return Location(self.spark, f"{self.journal}/rows/{state}")


def _overwrite(df: DataFrame, partition_column: str, folder: str) -> None:
    writer = df.write.partitionBy(partition_column).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(folder)
