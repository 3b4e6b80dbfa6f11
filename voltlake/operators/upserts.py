"""Full-row upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.joins import join_nullsafe


def supersede(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing matched rows. Incoming keys must be unique."""
    unmatched = join_nullsafe(stored, incoming.select(*keys), keys, "left_anti")
    return unmatched.unionByName(incoming)


def overlay(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    fixed: Sequence[str],
    version: str,
) -> DataFrame:
    """Upsert the highest version per key, including nulls, and preserve the stored ``fixed`` columns.

    A stored row's ``version`` identifies the last incoming row applied to it, or is null if none
    was. This makes the merge idempotent and independent of input order. Stored keys must be unique.
    Using one aggregation instead of a join lets keys with many versions be reduced map-side.
    """
    value_columns = [name for name in stored.columns if name not in (*keys, *fixed)]
    # ``max_by`` skips null ordering values, so wrap the version in a struct, where null sorts lowest.
    latest_values = F.max_by(F.struct(*value_columns), F.struct(version)).alias(
        "_newest"
    )
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    merged = combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in fixed), latest_values
    )
    return merged.select(*keys, *fixed, "_newest.*")


def merge_action(id_column: str, version: str) -> Column:
    """Return the merge action applied to a row: ``inserted``, ``updated`` or ``kept``."""
    return (
        F.when(F.col(version).isNull(), "kept")
        .when(F.col(id_column).isNull(), "inserted")
        .otherwise("updated")
    )
