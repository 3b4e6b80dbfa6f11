"""Skew-tolerant window functions that distribute a large key across tasks.

``Window.partitionBy(device)`` sends all rows of a device to one task, and an unpartitioned window
does so for the entire table. A :class:`Timeline` computes the same results in parallel:

1. Keys that are too large for one task are split into slices. Every other key is a single slice.
2. The window function is evaluated within each slice.
3. For split keys, one summary row per slice carries state to the preceding or following slices.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.common import optimizer_barrier
from voltlake.operators.joins import join_nullsafe
from voltlake.operators.lookups import SlicedWindowFunction, row_number
from voltlake.operators.ranking import top_per_key
from voltlake.operators.slicing import SLICE, split_skewed_keys, assign_single_slice

# Constant partition key used for a global ordering of the table.
GLOBAL_KEY = "_whole_table"


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within each key. Null is treated as a regular key value.

    When ``annotate`` is called, any rows that tie on key and ``order`` must be exact duplicates.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    rows: DataFrame
    is_cut: bool
    has_pile: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Build a timeline, splitting skewed keys. With no keys, the table is treated as one group.

        This eagerly counts and samples ``df``, and ``annotate`` scans it again. Pass a table or a
        materialized result, then apply filters and expensive transformations to the timeline.
        """
        df, keys = _ensure_partition_keys(df, keys)
        return cls(tuple(keys), tuple(order_by), *split_skewed_keys(df, keys, order_by))

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Build an unsplit timeline for keys known to be small, e.g. one row per calendar minute."""
        df, keys = _ensure_partition_keys(df, keys)
        return cls(tuple(keys), tuple(order_by), *assign_single_slice(df))

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply ``func``, which must preserve the key, order and slice columns."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> "Timeline":
        """Keep the rows that meet the condition."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "Timeline":
        """Select ``columns`` in addition to the key, slice and order columns."""
        return replace(
            self, rows=self.rows.select(*self.slice_keys, *self.order, *columns)
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def one_per_position(self, *tie_breakers: Column | str) -> "Timeline":
        """Deduplicate on key and order, keeping the first row by ``tie_breakers``.

        Without tie-breakers, tied rows must be exact duplicates. The shuffle and sort are shared
        with subsequent window functions, unless there are so many ties that they have to be
        reduced before reaching a single task.
        """
        order_by = [*self.order, *tie_breakers]
        if self.has_pile:
            deduplicated = top_per_key(
                self.rows, [*self.slice_keys, *self.order], order_by, 1, "_kept"
            )
        else:
            window = Window.partitionBy(*self.slice_keys).orderBy(*order_by)
            ties = (
                F.lag(name).over(window).eqNullSafe(F.col(name)) for name in self.order
            )
            is_duplicate = reduce(
                operator.and_, ties, F.lag(F.lit(True), 1, False).over(window)
            )
            deduplicated = self.rows.withColumn("_kept", ~is_duplicate).where("_kept")
        return replace(self, rows=deduplicated.drop("_kept"), has_pile=False)

    def without_piles(self) -> "Timeline":
        """Deduplicate only if a row has too many duplicates for one task; otherwise they may remain."""
        return self.one_per_position() if self.has_pile else self

    def annotate(self, **window_funcs: SlicedWindowFunction) -> "Timeline":
        """Add a column for each window function. All of them share one shuffle and one summary."""
        window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        partials = {name: func.within(window) for name, func in window_funcs.items()}
        if not self.is_cut:
            results = {
                name: func.combine(partials[name], F.lit(None))
                for name, func in window_funcs.items()
            }
            return self.with_columns(**results)
        carry_names = {name: f"_carried_{name}" for name in window_funcs}
        carry_df = self._carry(window_funcs).withColumnsRenamed(carry_names)
        df = self.join_per_slice(self.rows.withColumns(partials), carry_df)
        results = {
            name: func.combine(df[name], df[carry_names[name]])
            for name, func in window_funcs.items()
        }
        return replace(self, rows=df.withColumns(results).drop(*carry_names.values()))

    def frame(self) -> DataFrame:
        """Return the underlying DataFrame without the helper columns."""
        return self.rows.drop(SLICE, GLOBAL_KEY)

    def cut_rows(self) -> DataFrame:
        """Return the rows of keys that were split into multiple slices."""
        return self.rows.where(F.col(SLICE) > 0)

    def join_per_slice(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left join one row per slice of the split keys; at most two per boundary, so safe to broadcast."""
        return join_nullsafe(df, F.broadcast(per_slice_df), self.slice_keys, "left")

    def _carry(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self.cut_rows()
            .groupBy(*self.slice_keys)
            .agg(
                *(
                    func.summarize(sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return summaries.withColumns(
            {
                name: func.across(F.col(name), key_window)
                for name, func in window_funcs.items()
            }
        )


def _ensure_partition_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    if keys:
        return df, keys
    return df.select("*", optimizer_barrier(F.lit(0)).alias(GLOBAL_KEY)), [GLOBAL_KEY]


def with_sequence_number(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add a global, gapless sequence number ordered by ``order_by``, starting at ``after + 1``."""
    numbered = Timeline.of(df, [], order_by).annotate(**{name: row_number()}).frame()
    return numbered.withColumn(name, F.col(name) + after)
