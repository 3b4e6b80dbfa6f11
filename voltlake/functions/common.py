"""General-purpose column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def positive_part(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def smoothed_mean(
    total: Column, count: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the Bayesian average with pseudocount ``prior_weight``, or ``prior`` without data."""
    return (F.zeroifnull(total) + prior * prior_weight) / (
        F.zeroifnull(count) + prior_weight
    )


def optimizer_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block optimizer rewrites. Use in a separate ``select``.

    Spark inlines ordinary expressions into every filter that references them and applies constant
    folding. It does neither to generator output.
    """
    return F.explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def explode_records(records: Iterable[dict[str, Column]]) -> Column:
    """Explode records of named expressions into one row per record."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in records
    )
    return F.inline(F.array(*structs))


def explode_matching_names(**conditions: Column) -> Column:
    """Explode into one row per true condition, containing that condition's name."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.explode(F.array_compact(F.array(*names)))
