"""Skew-resistant joins and union helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.voltlake.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated broadcast size of each value, excluding string contents.
BYTES_PER_VALUE = 16
FREQUENT_KEYS = 10_000


def join_nullsafe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a flat dimension table with one row per join key.

    The dimension is broadcast if its estimated size is within the threshold. Otherwise, only its
    rows for hot keys are broadcast, leaving just the low-frequency keys for the shuffle join.
    """
    threshold = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)
    )
    if _size_in_bytes(dimension) <= int(threshold):
        return df.join(F.broadcast(dimension), key, how)

    key_counts_df = df.groupBy(key).count().orderBy(F.desc("count"))
    hot_keys_df = F.broadcast(
        materialize(key_counts_df.limit(FREQUENT_KEYS).select(key))
    )
    hot_dim_df = F.broadcast(dimension.join(hot_keys_df, key, "left_semi"))
    hot_df = join_nullsafe(df, hot_keys_df, [key], "left_semi").join(
        hot_dim_df, key, how
    )
    cold_df = join_nullsafe(df, hot_keys_df, [key], "left_anti").join(
        dimension, key, how
    )
    return hot_df.unionByName(cold_df)


def with_zone(device_totals: DataFrame, meters: DataFrame) -> DataFrame:
    """Add ``grid_zone`` to per-device aggregates; null for a null or unregistered ``device_id``.

    The aggregates have no hot keys, so Spark can pick a join strategy from the size of ``meters``.
    """
    return device_totals.join(
        meters.select("device_id", "grid_zone"), "device_id", "left"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _size_in_bytes(df: DataFrame) -> int:
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_size = sum(string_sizes, F.lit(BYTES_PER_VALUE * len(df.columns)))
    return df.select(F.sum(row_size)).first()[0] or 0
