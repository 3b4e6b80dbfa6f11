"""Salted joins for skewed keys, such as a text with many duplicates.

Spark splits a skewed join automatically only if no later step relies on its partitioning. Here each
row of a hot key is assigned a salt (``_lane``), and the matching lookup row is replicated once per
salt. This works in any query plan, and neither side has to be small enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.runtime import materialize_as_table

# Target rows per salt. A key's salt count is capped once it is enough to cover all partitions.
LANE_ROWS = 256
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lanes:
    """A salting plan for joins on ``key``, with salts derived from a hash of ``spread_by``."""

    key: str
    spread_by: str
    # The hash and salt count of each hot key; None if there are no hot keys.
    frequent: DataFrame | None

    @classmethod
    def plan(
        cls, counts_df: DataFrame, key: str, spread_by: str, count_column: str = "count"
    ) -> "Lanes":
        """Build a salting plan for the most frequent keys from a table of row counts per key.

        At most four keys per shuffle partition are broadcast, each as a hash and a salt count. Any
        key beyond that limit has too few rows to fill a quarter of an average partition.
        """
        spark = counts_df.sparkSession
        hot_keys = (
            counts_df.where(F.col(count_column) > LANE_ROWS)
            .select(F.xxhash64(key).alias("_slot"), count_column)
            .orderBy(F.desc(count_column))
            .limit(_max_salt_count(spark))
            .select(
                "_slot",
                compute_salt_count(spark, F.col(count_column), LANE_ROWS).alias(
                    "_lanes"
                ),
            )
            .toArrow()
        )
        return cls(
            key, spread_by, spark.createDataFrame(hot_keys) if len(hot_keys) else None
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a materialised lookup table with one row per key (inner, left, semi or anti).

        Salting only balances the load. The result equals a plain join even if the counts are wrong.
        """
        if self.frequent is None:
            return df.join(lookup_df, self.key, how)
        salt = F.zeroifnull(F.pmod(F.xxhash64(self.spread_by), "_lanes"))
        salted_df = self._with_lane(df, salt, "left")
        extra_salts = F.explode(F.sequence(F.lit(1), F.col("_lanes") - 1))
        replicated_df = materialize_as_table(
            self._with_lane(lookup_df, extra_salts, "inner")
        )
        salted_lookup_df = lookup_df.withColumn("_lane", F.lit(0)).unionByName(
            replicated_df
        )
        return salted_df.join(salted_lookup_df, [self.key, "_lane"], how).drop("_lane")

    def _with_lane(self, df: DataFrame, salt: Column, how: str) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self.frequent), F.xxhash64(self.key) == F.col("_slot"), how
        )
        return joined_df.select(*df.columns, salt.alias("_lane"))


def compute_salt_count(
    spark: SparkSession, row_count: Column, rows_per_salt: int
) -> Column:
    """Return ``ceil(row_count / rows_per_salt)``, capped at what the shuffle partitions can use."""
    return F.least(F.ceil(row_count / rows_per_salt), F.lit(_max_salt_count(spark)))


def _max_salt_count(spark: SparkSession) -> int:
    return SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
