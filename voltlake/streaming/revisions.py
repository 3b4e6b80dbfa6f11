"""Table-backed keyed state for streams whose state grows with the number of devices.

Each micro-batch appends a revision only for the keys it changes, so writes scale with the batch
size. Periodic compaction removes obsolete revisions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.ranking import last_per_key
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.streaming.runner import MicroBatch

# Holds the ID of the micro-batch that wrote the row.
REVISION_COLUMN = "revision"
BATCHES_PER_COMPACTION = 60


def with_revisions(table: Table) -> Table:
    """Return the table definition with a ``revision`` column and per-batch appends enabled."""
    return replace(
        table, columns={**table.columns, REVISION_COLUMN: "bigint"}, per_load=True
    )


class RevisionStore:
    """Keyed state stored in a :func:`with_revisions` table and written by a single stream."""

    def __init__(self, warehouse: ParquetWarehouse, table: Table):
        self._warehouse, self._table = warehouse, table

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._warehouse.read(self._table)).drop(REVISION_COLUMN)

    def before(self, micro_batch: MicroBatch, keys: DataFrame) -> DataFrame:
        """Return the latest rows for ``keys`` written before this micro-batch, even on a retry."""
        stored = self._warehouse.look_up(self._table, keys)
        return self._newest(
            stored.where(F.col(REVISION_COLUMN) < micro_batch.batch_id)
        ).drop(REVISION_COLUMN)

    def add(self, micro_batch: MicroBatch, updates: DataFrame) -> None:
        """Append ``updates`` as the latest revision of their keys. Call this last in a batch."""
        revision = updates.withColumn(REVISION_COLUMN, F.lit(micro_batch.batch_id))
        self._warehouse.append(self._table, revision, micro_batch.name)
        if (micro_batch.batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._warehouse.compact(
                self._table, keep=lambda stored: self._needed(stored, micro_batch)
            )

    def _needed(self, stored: DataFrame, micro_batch: MicroBatch) -> DataFrame:
        """Retain the batch's rows and each key's latest prior revision, in case of a retry."""
        is_older = F.col(REVISION_COLUMN) < micro_batch.batch_id
        return self._newest(stored.where(is_older)).unionByName(stored.where(~is_older))

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._table.key, [REVISION_COLUMN])
