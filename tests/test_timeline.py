"""Timeline matches standard window functions without sending a skewed key to a single task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.failures import fail_first_task_attempt
from tests.support.results import assert_same_rows, collect_rows
from voltlake.operators import lookups
from voltlake.operators.slicing import MIN_CUT_ROWS, SLICE
from voltlake.operators.timeline import Timeline, with_sequence_number

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture
def series(spark):
    """Skewed data: two hot keys (one null), many small keys, duplicate times and sparse values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice((1, 1, None, rng.randrange(100))),
            rng.choice((None, 5, rng.randrange(200))),
            row_id,
            rng.randrange(-50, 50) if rng.random() < 0.1 else None,
        )
        for row_id in range(1000)
    ]
    return spark.createDataFrame(rows, "key int, time int, id int, value int")


def annotate_with_timeline(timeline):
    value = F.col("value")
    return timeline.annotate(
        previous=lookups.previous(value),
        following=lookups.following(value),
        total=lookups.running_sum("id"),
        place=lookups.row_number(),
        size=lookups.row_count(),
        record=lookups.preceding_max(value),
        latest=lookups.latest(value),
    ).frame()


def annotate_with_window_functions(df, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    return df.withColumns(
        {
            "previous": F.lag("value").over(window),
            "following": F.lead("value").over(window),
            "total": F.sum("id").over(window),
            "place": F.row_number().over(window),
            "size": F.count("*").over(Window.partitionBy(*keys)),
            "record": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "latest": F.last("value", ignorenulls=True).over(window),
        }
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize("is_cut", [True, False], ids=["cut", "uncut"])
def test_lookups_match_window_functions(request, series, keys, is_cut):
    if is_cut:
        request.getfixturevalue("as_if_large")
    timeline = Timeline.of(series, keys, ORDER_COLUMNS)
    assert timeline.is_cut == is_cut
    assert_same_rows(
        collect_rows(annotate_with_timeline(timeline)),
        collect_rows(annotate_with_window_functions(series, keys)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookups_work_across_slices_emptied_by_filter(series):
    has_value = F.col("value").isNotNull()
    timeline = Timeline.of(series, ["key"], ORDER_COLUMNS).where(has_value)
    expected = annotate_with_window_functions(series.where(has_value), ["key"])
    assert_same_rows(
        collect_rows(annotate_with_timeline(timeline)), collect_rows(expected)
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_tie_group_is_detected_and_deduplicated_by_tiebreaker(series):
    timeline = Timeline.of(series, ["key"], ["time"])
    assert timeline.has_pile
    deduplicated = timeline.one_per_position(F.desc("id")).frame().drop("value")
    expected = series.groupBy("key", "time").agg(F.max("id").alias("id"))
    assert_same_rows(collect_rows(deduplicated), collect_rows(expected))


@pytest.mark.parametrize("time", ["id", "0"], ids=["spread out", "at one instant"])
def test_skewed_key_is_split_into_small_slices(spark, time):
    row_count = 12 * MIN_CUT_ROWS
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, -1, id % 999) key", f"{time} time", "id"
    )
    timeline = Timeline.of(df, ["key"], ORDER_COLUMNS)
    slices = collect_rows(timeline.rows.groupBy(*timeline.slice_keys).count())
    assert {row["key"] for row in slices if row[SLICE] > 0} == {-1}
    assert max(row["count"] for row in slices) < row_count / 40


@pytest.mark.usefixtures("as_if_large")
def test_sequence_numbers_stay_gapless_after_task_retries(spark):
    df = fail_first_task_attempt(
        spark.range(300, numPartitions=2).selectExpr("-id AS value")
    )
    numbered = with_sequence_number(df, ["value"], "serial", after=10).collect()
    assert sorted(numbered) == [(value, value + 310) for value in range(-299, 1)]
