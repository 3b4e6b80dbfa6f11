"""Window functions that a ``Timeline`` can evaluate slice by slice."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into within-slice and cross-slice steps.

    Attributes:
        within: Evaluates the function within one slice, given its window spec.
        summarize: Aggregates a slice into a summary, given each row's sort position.
        across: Computes a slice's carry-over value, given the summaries and their window spec.
        combine: Merges a row's slice-local value with the carry-over to produce the result.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value (lag), or null for the first row of a key."""
    return _adjacent_value(value, F.lag, F.max_by)


def following(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value (lead), or null for the last row of a key."""
    return _adjacent_value(value, F.lead, F.min_by)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value per key, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summarize=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(F.lit(1))


def row_count() -> SlicedWindowFunction:
    """Return the total row count for each key."""
    return SlicedWindowFunction(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summarize=lambda _: F.count("*"),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Return the running maximum per key, excluding the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_before(window)),
        summarize=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(_before(window)),
        combine=F.greatest,
    )


def latest(value: Column) -> SlicedWindowFunction:
    """Forward-fill the last non-null value per key, up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summarize=lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before(window)
        ),
        combine=F.coalesce,
    )


def _adjacent_value(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # is_in_slice distinguishes an adjacent row with a null value from one in another slice.
    return SlicedWindowFunction(
        within=lambda window: F.struct(
            offset_fn(value).over(window).alias("value"),
            offset_fn(F.lit(True)).over(window).alias("is_in_slice"),
        ),
        summarize=lambda position: boundary_agg(value, position),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: F.when(
            local["is_in_slice"], local["value"]
        ).otherwise(carry),
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
