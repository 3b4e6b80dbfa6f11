"""Split skewed keys into ordered slices of roughly equal size.

A random sample identifies the keys that are too large for one task, and their slice boundaries.
Boundaries affect only load balancing, never results. There are at most about ``MAX_SLICES``
regardless of input size, which bounds the data collected or broadcast by this module.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.common import optimizer_barrier
from voltlake.operators.joins import join_nullsafe

# Slice number column: starts at 1 for split keys and is 0 for unsplit keys.
SLICE = "_slice"

# Below this row count, sorting a key is faster than splitting it.
MIN_CUT_ROWS_SETTING = "spark.voltlake.minCutRows"
MIN_CUT_ROWS = 50_000
# Slices are hash partitioned, so many are needed per shuffle partition to balance the load.
SLICES_PER_PARTITION = 16
# A key is considered skewed if it fills half a partition.
LARGE_KEY_SLICES = SLICES_PER_PARTITION // 2
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16


class Slices(NamedTuple):
    """A DataFrame with a ``SLICE`` column, plus skew flags derived from the sample."""

    rows: DataFrame
    # Whether any key was split into multiple slices.
    is_cut: bool = False
    # Whether rows with identical key and order values reach the skew threshold. They can't be split.
    has_pile: bool = False


def assign_single_slice(df: DataFrame) -> Slices:
    """Assign every row to slice 0, leaving all keys unsplit."""
    return Slices(df.withColumn(SLICE, F.lit(0)))


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Slices:
    """Count the rows and, if above the configured threshold, sample them and split skewed keys."""
    conf = df.sparkSession.conf
    num_slices = int(conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION
    min_rows = int(conf.get(MIN_CUT_ROWS_SETTING, str(MIN_CUT_ROWS)))
    row_count = df.count()
    if row_count <= min_rows:
        return assign_single_slice(df)
    slice_size = math.ceil(
        max(min_rows / LARGE_KEY_SLICES, row_count / min(num_slices, MAX_SLICES))
    )
    sampled_df = _sample_slice_boundaries(df, keys, order_by, slice_size)
    # Collect the boundaries once so that retried tasks assign each row to the same slice.
    boundary_table = sampled_df.toArrow()
    if boundary_table.num_rows == 0:
        return assign_single_slice(df)
    boundaries = df.sparkSession.createDataFrame(boundary_table, sampled_df.schema)
    max_boundaries = pc.max(pc.list_value_length(boundary_table["_cuts"])).as_py()
    sliced_df = _assign_slices(df, boundaries, keys, order_by, max_boundaries)
    return Slices(
        sliced_df, is_cut=True, has_pile=pc.any(boundary_table["_has_pile"]).as_py()
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_size: int
) -> DataFrame:
    """Return one row per skewed key with the upper bounds of its slices in ascending order."""
    stride = min(SAMPLES_PER_SLICE, slice_size)
    samples = F.sort_array(F.collect_list(F.struct(*order_by)))
    repeated_bounds = F.filter(
        "_cuts", lambda bound, i: bound == F.get("_cuts", i + LARGE_KEY_SLICES)
    )
    return (
        df.select(*keys, *order_by)
        .sample(stride / slice_size, seed=0)
        .groupBy(*keys)
        .agg(F.filter(samples, lambda _, i: (i + 1) % stride == 0).alias("_cuts"))
        .where(F.size("_cuts") >= LARGE_KEY_SLICES)
        .withColumn("_has_pile", F.size(repeated_bounds) > 0)
    )


def _assign_slices(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Assign slices by binary search over each key's boundaries, using one projection per iteration."""
    search_df = join_nullsafe(df, F.broadcast(boundaries), keys, "left").withColumns(
        {"_position": F.struct(*order_by), "_passed": F.lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_passed + {1 << bit}"
        step_sql = f"if(get(_cuts, {candidate} - 1) < _position, {candidate}, _passed)"
        search_df = search_df.withColumn("_passed", F.expr(step_sql))
    slice_number = F.expr("if(_cuts IS NULL, 0, _passed + 1)")
    return search_df.select(*df.columns, optimizer_barrier(slice_number).alias(SLICE))
