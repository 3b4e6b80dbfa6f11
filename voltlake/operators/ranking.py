"""Deduplication and top-N operators that reduce hot keys map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of rows shown in a table preview.
PREVIEW_ROWS = 5


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, optionally with the key's row count.

    Null keys are grouped like any other. Rows that tie on ``order_by`` must be exact duplicates.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``first_per_key`` for nulls and ties."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by, None)


def lowest_id_per_key(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, ordering by a unique, non-null id.

    Columns are aggregated separately, so Spark uses hash rather than sort aggregation when there
    are no string or struct columns.
    """
    aggs = (
        F.min_by(name, id_column).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*aggs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column | str, Column | str], Column],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    row_agg = agg_fn(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    deduplicated_df = df.groupBy(*keys).agg(row_agg, *count_aggs).select("*", "_row.*")
    return deduplicated_df.select(*df.columns, *([count_as] if count_as else []))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle (``WindowGroupLimit``),
    so each map task emits at most ``n`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).where(F.col(rank_as) <= n)


def take_numbered_rows(
    df: DataFrame, n: int, order_by_desc: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by_desc`` (arbitrary if empty), adding ``row_num``."""
    sorted_df = df.orderBy(*map(F.desc, order_by_desc)) if order_by_desc else df
    entry = F.struct(*order_by_desc, F.struct(*df.columns).alias("row"))
    top_df = sorted_df.limit(n).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    return top_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("row_num"), "col.row.*"
    )
