"""Star schema uniqueness and foreign key checks, since Parquet doesn't enforce constraints."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.errors import IntegrityError
from voltlake.functions.common import all_not_null
from voltlake.operators.joins import join_dimension, union_all


class Dimension(NamedTuple):
    """A dimension table and the id column that facts reference as a foreign key."""

    name: str
    rows: DataFrame
    id_column: str


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each duplicate key with its ``row_count``, ignoring keys that contain a null."""
    counts_df = (
        df.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )
    return counts_df.where(F.col("row_count") > 1)


def find_orphan_facts(facts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the facts with no matching dimension row. Null foreign keys are allowed."""
    foreign_key = dimension.id_column
    non_null_df = facts.where(all_not_null(foreign_key))
    return join_dimension(
        non_null_df, dimension.rows.select(foreign_key), foreign_key, "left_anti"
    )


def validate_star_schema(
    facts: DataFrame, keys: Sequence[str], dimensions: Sequence[Dimension]
) -> None:
    """Raise ``IntegrityError`` if any table has duplicate keys or any fact is orphaned."""
    violations = {"repeated fact keys": find_duplicate_keys(facts, keys)}
    for dimension in dimensions:
        name, dimension_df, id_column = dimension
        violations[f"repeated {name} keys"] = find_duplicate_keys(
            dimension_df, [id_column]
        )
        violations[f"facts without their {name}"] = find_orphan_facts(facts, dimension)
    labelled_dfs = (
        df.select(F.lit(label).alias("defect")) for label, df in violations.items()
    )
    counts = union_all(labelled_dfs).groupBy("defect").count().collect()
    if counts:
        raise IntegrityError(
            "; ".join(f"{count} {label}" for label, count in sorted(counts))
        )
