"""Pearson correlation from mergeable moments, so that rows are aggregated only once.

Squares and cross-products are mean-centred. Raw sums of squares would suffer catastrophic
cancellation over billions of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.common import clamp

_PRODUCTS = ("xx", "yy", "xy")


def moments(x: str, y: str) -> list[Column]:
    """Return count, mean, min, max and co-moment aggregates for two non-null columns."""
    columns = {"x": x, "y": y}
    return [
        F.count("*").alias("pairs"),
        *(F.avg(column).alias(f"mean_{axis}") for axis, column in columns.items()),
        *(F.min(column).alias(f"min_{axis}") for axis, column in columns.items()),
        *(F.max(column).alias(f"max_{axis}") for axis, column in columns.items()),
        *(
            (F.covar_pop(columns[a], columns[b]) * F.count("*")).alias(a + b)
            for a, b in _PRODUCTS
        ),
    ]


def pool_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments per key. All partials for a key must fit in one task."""
    pair_count = F.col("pairs")
    window = Window.partitionBy(*keys)
    pooled_df = partials.withColumns(
        {
            f"pooled_{axis}": F.sum(pair_count * partials[f"mean_{axis}"]).over(window)
            / F.sum(pair_count).over(window)
            for axis in "xy"
        }
    )
    delta = {axis: F.col(f"mean_{axis}") - F.col(f"pooled_{axis}") for axis in "xy"}
    return pooled_df.groupBy(*keys).agg(
        F.sum(pair_count).alias("pairs"),
        *(F.first(f"pooled_{axis}").alias(f"mean_{axis}") for axis in "xy"),
        *(F.min(f"min_{axis}").alias(f"min_{axis}") for axis in "xy"),
        *(F.max(f"max_{axis}").alias(f"max_{axis}") for axis in "xy"),
        *(
            F.sum(F.col(a + b) + pair_count * delta[a] * delta[b]).alias(a + b)
            for a, b in _PRODUCTS
        ),
    )


def pearson_correlation() -> Column:
    """Return Pearson's r from a row of moments, or null if either variable is constant."""
    both_vary = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return F.when(
        both_vary, clamp(F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")), -1, 1)
    )
