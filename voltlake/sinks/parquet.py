"""A warehouse of partitioned Parquet tables, one directory each, readable by any Spark job.

Each write adds or overwrites individual partitions and commits only after all its tasks succeed.
A lost executor therefore causes a retry but no data loss, and an interrupted write is safe to
rerun. Only ``store`` implicitly truncates date partitions that are absent from its input.
Plain Parquet has no transactions, so each table must have a single writer at a time.
"""

import io
import json
import logging
import uuid
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from voltlake.filesystem import Location
from voltlake.functions.clock import in_range
from voltlake.operators.joins import join_nullsafe
from voltlake.operators.upserts import supersede
from voltlake.schemas import to_ddl
from voltlake.session import cached, configure_session, new_scratch_dir
from voltlake.sinks.compaction import LOAD_PARTITION, UNDATED, TableCompactor, Selection
from voltlake.sinks.table import Table

log = logging.getLogger(__name__)

PARTITION_COLUMN = "partition_date"
# Load ID used for overwrites. It is the only partition of a table without date partitioning.
UNPARTITIONED = "whole"
# Spark's partition value for a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Metadata file from which Parquet readers get a directory's schema.
SCHEMA_FILE = "_common_metadata"

Dates = Collection[date | str | None]


class ParquetWarehouse:
    """Parquet tables under ``root``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = (root or new_scratch_dir(spark)).rstrip("/")
        if not root:
            log.info("no warehouse was named, so tables go to %s", self.root)

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, so readers see its schema even while empty."""
        schema_file = Location(self.spark, f"{self.path(table)}/{SCHEMA_FILE}")
        if not schema_file.exists():
            buffer = io.BytesIO()
            pq.write_metadata(to_arrow_schema(self._no_rows(table).schema), buffer)
            schema_file.make_file(buffer.getvalue())

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written to."""
        return Location(self.spark, self.path(table)).exists()

    def is_empty(self, table: Table) -> bool:
        """Return True if no rows have ever been written to the table."""
        return not self._partitions(table)

    def dates(self, table: Table) -> list[str | None]:
        """List the partition dates in ascending order, with None for the null partition."""
        values = (
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in sorted(self._partitions(table))
        )
        return [None if value == NULL_PARTITION else value for value in values]

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and scanned."""
        paths = {name: f"{self.path(table)}/{name}" for name in self._partitions(table)}
        if table.per_load:
            paths = self._compaction(table).with_pending(paths)
        if dates is not None:
            paths = {
                name: paths[name]
                for name in map(_partition_dir_name, dates)
                if name in paths
            }
        if not paths:
            return self._no_rows(table)
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*sorted(paths.values()))

    def read_between(
        self, table: Table, start_date: date | str, end_date: date | str
    ) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date``, inclusive."""
        dates = (
            day
            for day in self.dates(table)
            if day and str(start_date) <= day[:10] <= str(end_date)
        )
        return self.read(table, list(dates))

    def read_range(
        self, table: Table, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read rows whose ``date_sql`` column is in ``[start, end)``. None means unbounded."""
        if not (start or end):
            return self.read(table)
        start_date = (start or datetime.min).date()
        end_date = (end or datetime.max).date()
        return self.read_between(table, start_date, end_date).where(
            in_range(table.date_sql, start, end)
        )

    def dates_of(self, table: Table, rows: DataFrame) -> list[str | None]:
        """Return the distinct partition dates of ``rows``."""
        return [day for (day,) in rows.select(self._date(table)).distinct().collect()]

    def read_beside(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to."""
        if table.date_sql is None or self.is_empty(table):
            return self.read(table)
        return self.read(table, self.dates_of(table, rows))

    def look_up(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return existing rows matching the keys of ``rows``, pruning by partition and time."""
        if table.date_sql in table.key and not self.is_empty(table):
            existing_df = self._read_during(table, rows)
        else:
            existing_df = self.read_beside(table, rows)
        # If the key set is small at runtime, Spark broadcasts it and avoids shuffling the table.
        return join_nullsafe(
            existing_df, rows.select(*table.key), table.key, "left_semi"
        )

    def replace(self, table: Table, rows: DataFrame, dates: Dates = ()) -> None:
        """Overwrite the date partitions present in ``rows``, or all of an unpartitioned table.

        Partitions listed in ``dates`` that receive no rows are truncated.
        """
        partition_names = (
            map(_partition_dir_name, dates)
            if table.date_sql
            else [f"{LOAD_PARTITION}={UNPARTITIONED}"]
        )
        paths = [f"{self.path(table)}/{name}" for name in partition_names]
        old_files = [Location(self.spark, path).children() for path in paths]
        self._write(table, rows, UNPARTITIONED)
        for path, files in zip(paths, old_files):
            if files and files == Location(self.spark, path).children():
                # Dynamic overwrite skips partitions with no input rows, so truncate explicitly.
                self._no_rows(table).write.mode("overwrite").parquet(path)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``rows`` and read it back."""
        self.recover(table)
        self.replace(table, rows, self.dates(table))
        return self.read(table)

    def seed(self, table: Table, rows: DataFrame) -> None:
        """Write the table's initial rows, unless an earlier run or another job has populated it."""
        started_marker, done_marker = (
            self._journal_file(table, state) for state in ("_SEEDING", "_SEEDED")
        )
        if started_marker.exists() or (
            self.is_empty(table) and not done_marker.exists()
        ):
            started_marker.settle("")
            self.replace(table, rows)
            started_marker.move_to(done_marker)

    def append(self, table: Table, rows: DataFrame, load_id: str) -> None:
        """Append a load idempotently: it gets its own partitions, which a retry overwrites."""
        if not table.per_load:
            raise ValueError(f"{table.name} is not declared to grow by loads.")
        compactor = self._compaction(table)
        compactor.finish()
        if compacted_partitions := compactor.parts_holding(load_id):
            rows = table.conform(rows).where(
                ~self._part(table).isin(compacted_partitions)
            )
        self._write(table, rows, load_id)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self.merge(table, table.conform(rows), partial(supersede, keys=table.key))

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        dates: Collection[str | None] | None = None,
    ) -> None:
        """Rewrite the partitions that ``rows`` belong to with ``merge_fn(existing_df, rows)``.

        Passing their ``dates`` avoids an extra scan of ``rows``. The result is staged in a journal
        so that the next merge can complete an interrupted overwrite. Always derive changes from
        ``existing_df``, because an earlier read of the table may predate that recovery.
        """
        self.recover(table)
        if self.is_empty(table):
            self.replace(table, merge_fn(self.read(table), rows))
            return
        if dates is None and table.date_sql:
            with cached(rows):
                dates = self.dates_of(table, rows)
                self.replace(table.journal, merge_fn(self.read(table, dates), rows))
        else:
            self.replace(table.journal, merge_fn(self.read(table, dates), rows))
        self._merge_mark(table, "_PENDING").settle(json.dumps(list(dates or ())))
        self.recover(table)

    def insert_missing(self, table: Table, rows: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. Keys must be unique within ``rows``."""
        # Use a new load ID: Spark's append mode would also commit task files left by a crashed job.
        load_id = uuid.uuid4().hex
        self.recover(table)
        if self.is_empty(table):
            self.append(table, rows, load_id)
            return
        with cached(table.conform(rows)) as incoming_df:
            existing_keys_df = self.look_up(table, incoming_df).select(*table.key)
            self.append(
                table,
                join_nullsafe(incoming_df, existing_keys_df, table.key, "left_anti"),
                load_id,
            )

    def compact(
        self, table: Table, before: date | None = None, keep: Selection | None = None
    ) -> None:
        """Compact the small files of a ``per_load`` table, optionally only ``before`` a date.

        Already compacted partitions are skipped. The others retain all rows unless ``keep`` filters
        them. Among compacted loads, only each stream's latest can safely be replayed.
        """
        compactor = self._compaction(table)
        compactor.finish()
        partitions = (
            name
            for name in self._parts(table)
            if not before or name < _partition_dir_name(before)
        )
        compactor.rewrite(list(filter(compactor.is_scattered, partitions)), keep)

    def prune(self, table: Table, keep: Selection) -> None:
        """Rewrite an entire ``per_load`` table, retaining only the rows selected by ``keep``."""
        compactor = self._compaction(table)
        compactor.finish()
        compactor.rewrite(self._parts(table), keep)

    def recover(self, table: Table) -> None:
        """Complete a merge or compaction that was interrupted by a crash."""
        if table.per_load:
            self._compaction(table).finish()
        elif (pending_marker := self._merge_mark(table, "_PENDING")).exists():
            self.replace(
                table, self.read(table.journal), json.loads(pending_marker.text())
            )
            pending_marker.move_to(self._merge_mark(table, "_APPLIED"))

    def _read_during(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read existing rows within the min/max time range of ``rows`` in each partition."""
        time_col = table.date_sql
        bounds = (agg_fn(time_col).cast("string") for agg_fn in (F.min, F.max))
        time_ranges = rows.groupBy(self._date(table)).agg(*bounds).collect()
        predicates = (
            f"{time_col} BETWEEN '{start}' AND '{end}'"
            for day, start, end in time_ranges
            if day
        )
        existing_df = self.read(table, [day for day, _, _ in time_ranges])
        return existing_df.where(" OR ".join([f"{time_col} IS NULL", *predicates]))

    def _compaction(self, table: Table) -> TableCompactor:
        journal_path = f"{self.path(table.journal)}/compaction"
        return TableCompactor(
            self.spark, self.path(table), journal_path, table.columns, self._part(table)
        )

    def _merge_mark(self, table: Table, state: str) -> Location:
        return self._journal_file(table, f"{LOAD_PARTITION}={UNPARTITIONED}/{state}")

    def _journal_file(self, table: Table, name: str) -> Location:
        return Location(self.spark, f"{self.path(table.journal)}/{name}")

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"cast(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
        return self.spark.range(1).where("false").selectExpr(*null_exprs)

    def _partitions(self, table: Table) -> set[str]:
        names = Location(self.spark, self.path(table)).children()
        return {
            name
            for name in names
            if name.startswith((f"{PARTITION_COLUMN}=", f"{LOAD_PARTITION}="))
        }

    def _parts(self, table: Table) -> list[str]:
        """List the directories that contain the table's load partitions."""
        partitions = sorted(self._partitions(table))
        return partitions if table.date_sql or not partitions else [UNDATED]

    def _part(self, table: Table) -> Column:
        """Build an expression for a row's date partition directory, or ``UNDATED``."""
        if table.date_sql is None:
            return F.lit(UNDATED)
        return F.concat(
            F.lit(f"{PARTITION_COLUMN}="),
            F.coalesce(self._date(table), F.lit(NULL_PARTITION)),
        )

    @staticmethod
    def _date(table: Table) -> Column:
        day_sql = f"string(date({table.date_sql}))"
        hour_suffix_sql = f" || 'T' || lpad(hour({table.date_sql}), 2, '0')"
        return F.expr(day_sql + hour_suffix_sql if table.by_hour else day_sql)

    def _write(self, table: Table, rows: DataFrame, load_id: str) -> None:
        rows, partition_cols = table.conform(rows), []
        if table.date_sql:
            partition_value = (
                self._date(table)
                if table.by_hour
                else F.expr(table.date_sql).cast("date")
            )
            rows = rows.withColumn(PARTITION_COLUMN, partition_value)
            partition_cols.append(PARTITION_COLUMN)
            if table.regroup:
                # Rebalancing writes a small partition as one file and splits a large one into many.
                rows = rows.hint("rebalance", PARTITION_COLUMN)
        if table.per_load or not table.date_sql:
            rows = rows.withColumn(LOAD_PARTITION, F.lit(load_id))
            partition_cols.append(LOAD_PARTITION)
        if table.by_hour:
            rows = rows.sortWithinPartitions(*partition_cols, table.date_sql)
        writer = rows.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(table))


def _partition_dir_name(day: date | str | None) -> str:
    return f"{PARTITION_COLUMN}={day or NULL_PARTITION}"
