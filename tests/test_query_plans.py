"""Tests that Spark produces the physical plans the library relies on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from voltlake.catalog import discover_jobs
from voltlake.operators.joins import join_dimension
from voltlake.operators.ranking import top_per_key
from voltlake.plans.facts.rollups import device_hourly_facts
from voltlake.plans.faults.detection import fault_classification
from voltlake.plans.star.point_in_time import fact_location_as_of, fact_price_as_of
from voltlake.session import overridden
from voltlake.sources.archive import read_messages
from voltlake.sources.payloads import decode_messages
from voltlake.streaming.layers import silver_rows


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(device_hourly_facts(spark, awkward_dir), "formatted")
    assert "LessThanOrEqual(power_kw,500.0)" in re.search("PushedFilters.*", plan)[0]
    assert "price_gbp" not in re.search("ReadSchema.*", plan)[0]


def test_payload_is_parsed_once_across_filters(spark, awkward_dir):
    plan = get_query_plan(
        silver_rows(decode_messages(read_messages(spark, awkward_dir)))
    )
    assert plan.count("from_json(") == 1


def test_deduplication_and_lag_share_one_shuffle_and_sort(spark, awkward_dir):
    plan = get_query_plan(fault_classification(spark, awkward_dir))
    assert plan.count("Exchange ") == plan.count("Sort ") == 1


@pytest.mark.parametrize(
    "name",
    ["price_history_scd2", "star_schema_load", "zone_star_load", "device_energy_cost"],
)
def test_readings_are_scanned_once_without_sort_aggregate(
    spark, awkward_dir, monkeypatch, name
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    plans.append(get_query_plan(discover_jobs()[name](spark, awkward_dir)))
    [plan] = (plan for plan in plans if "reading_id" in plan)
    assert (
        len(re.findall("FileScan.*reading_id", plan)) == 1
        and "SortAggregate" not in plan
    )


def test_top_per_key_applies_window_group_limit_before_shuffle(spark):
    ranked_df = top_per_key(
        spark.range(9).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3, "n"
    )
    assert re.search(
        r"(?s)Exchange .*WindowGroupLimit .*Partial", get_query_plan(ranked_df)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [fact_price_as_of, fact_location_as_of])
def test_as_of_join_avoids_cartesian_product_and_single_partition(
    spark, awkward_dir, job
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", get_query_plan(job(spark, awkward_dir))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("busy_key", ["0", "null"])
def test_non_broadcast_join_spreads_skewed_key_across_partitions(spark, busy_key):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {busy_key}, id) AS key"
    )
    dimension_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = join_dimension(skewed_df, dimension_df, "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6_000
    assert joined_df.where("NOT value <=> -key").isEmpty()
