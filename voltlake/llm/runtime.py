"""Cluster utilities for the corpus operators: shipping code to executors and using shared storage."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import voltlake
from voltlake.filesystem import Location
from voltlake.session import configure_session, new_scratch_dir

# Keys are 64-bit numbers, so this limit keeps a broadcast to a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

_supplied_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library_to_executors(spark: SparkSession) -> None:
    """Let the executors' Python workers import this library, even if it isn't installed there."""
    context = spark.sparkContext
    if context in _supplied_contexts:
        return
    package_dir = Path(voltlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_dir(spark)}/voltlake-modules.zip"
    Location(spark, path).make_file(buffer.getvalue())
    context.addPyFile(path)
    _supplied_contexts.add(context)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed and has accurate size
    statistics, which Spark uses to choose a join strategy.
    """
    spark = configure_session(df.sparkSession)
    scratch_dir = new_scratch_dir(spark)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching the single numeric column of ``keys``, which should be materialized."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join_keys` excludes, including those with a null key."""
    return _filter_by_keys(df, keys, "left_anti")


def is_broadcastable(keys: DataFrame) -> bool:
    """Check whether a materialized table of one or two numeric columns is small enough to broadcast."""
    return keys.count() <= MAX_BROADCAST_KEYS


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on ``keys``: broadcast if small, to avoid shuffling wide rows, or else shuffle both sides."""
    [key_column] = keys.columns
    keys = keys.toDF("key")
    right_df = F.broadcast(keys) if is_broadcastable(keys) else keys
    return df.join(right_df, df[key_column] == keys["key"], how)
