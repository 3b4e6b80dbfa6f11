"""Test that salted joins match plain joins and spread hot keys across tasks."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, collect_rows
from voltlake.llm.lanes import LANE_ROWS, SALTS_PER_PARTITION, Lanes

NUM_ROWS = 30_000


def create_skewed_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Create rows with skewed keys: 1/3 are 0, 1/6 are -1, 1/6 are null and the rest are unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 WHEN id % 3 = 2 THEN id END"
    return spark.range(num_rows).selectExpr("id", f"{key_expr} AS key")


def create_lookup_df(spark: SparkSession) -> DataFrame:
    return spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "id + 1 AS value")


def plan_salting(df: DataFrame) -> Lanes:
    return Lanes.plan(df.groupBy("key").count(), "key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("count", [0, 30, 3_000])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how, count):
    skewed_df = create_skewed_df(spark, count)
    joined_df = plan_salting(skewed_df).join(skewed_df, create_lookup_df(spark), how)
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(skewed_df.join(create_lookup_df(spark), "key", how)),
    )


def test_hot_key_stays_spread_across_partitions_downstream(spark, without_broadcasts):
    skewed_df = create_skewed_df(spark, NUM_ROWS)
    joined_df = (
        plan_salting(skewed_df).join(skewed_df, create_lookup_df(spark)).distinct()
    )
    hot_key_df = joined_df.select("key", F.spark_partition_id().alias("task")).where(
        "key = 0"
    )
    rows_per_task = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == NUM_ROWS / 3 and max(rows_per_task) < 0.4 * sum(
        rows_per_task
    )


def test_number_of_broadcast_keys_is_bounded(spark):
    key_counts_df = spark.range(10_000).selectExpr(
        "id AS key", f"id * {LANE_ROWS} AS count"
    )
    max_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = Lanes.plan(key_counts_df, "key", "id").frequent.collect()
    assert [num_salts for _, num_salts in hot_keys] == [max_salts] * max_salts
