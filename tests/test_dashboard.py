"""Tests for the dashboard's time range filter and previews."""

from datetime import datetime

import pytest

from tests.support.archives import DAY, at, complete, event, read_rows, write_archive
from tests.support.results import assert_matches_job_sql, collect_by_key, collect_rows
from voltlake.catalog import discover_jobs
from voltlake.plans.dimensions.times import time_dimension_preview
from voltlake.sources.star import read_facts

START = datetime(2024, 2, 24)
END = datetime(2024, 3, 2, 17)
FILTERED_VIEWS = (
    "dashboard_refresh",
    "demand_temperature_correlation",
    "efficiency_index",
    "fault_heatmap",
    "kpi_trend",
    "weekend_demand_profile",
)


@pytest.mark.parametrize("name", FILTERED_VIEWS)
def test_time_range_filter_matches_prefiltered_archive(
    spark, awkward_dir, tmp_path, name
):
    def read_rows_in_range(table, time_col):
        rows = complete(read_rows(awkward_dir, table), time_col)
        return [row for row in rows if START <= row[time_col] < END]

    archive = write_archive(
        tmp_path,
        meter_readings=read_rows_in_range("meter_readings", "event_time"),
        stored_facts=read_rows_in_range("stored_facts", "aggregated_timestamp"),
        stored_times=read_rows(awkward_dir, "stored_times"),
    )
    job = discover_jobs()[name]
    assert_matches_job_sql(job(spark, awkward_dir, start=START, end=END), job, archive)


def test_time_dimension_preview_returns_up_to_five_distinct_stored_rows(
    spark, data_dir
):
    stored_rows = read_rows(data_dir, "stored_times")
    preview_rows = collect_rows(time_dimension_preview(spark, data_dir))
    assert (
        sorted(row.pop("row_num") for row in preview_rows)
        == [1, 2, 3, 4, 5][: len(stored_rows)]
    )
    assert len({row["time_id"] for row in preview_rows}) == len(preview_rows)
    assert all(row in stored_rows for row in preview_rows)


def test_jobs_can_read_streamed_warehouse_instead_of_archive(
    spark, tmp_path, warehouse
):
    price_fields = {"electricity_price_gbp_per_kwh": 0.15}
    messages = [
        event(0, 0, **price_fields),
        event(1, DAY, power_kw=900, fault_num=3, **price_fields),
    ]
    archive = write_archive(tmp_path, topic_messages=messages)
    warehouse_dir = warehouse.root
    jobs = discover_jobs()
    jobs["gold_layer_stream"](spark, archive, warehouse_dir)
    jobs["reading_ingest_stream"](spark, archive, warehouse_dir)

    assert collect_by_key(
        jobs["latest_facts"](spark, warehouse_dir), "row_num", "avg_power_kw"
    ) == {1: 900, 2: 50}
    assert collect_by_key(
        jobs["dashboard_refresh"](spark, warehouse_dir), "scope", "alert"
    )["all"]
    assert jobs["weekend_demand_profile"](spark, warehouse_dir).first()[:3] == (
        True,
        12,
        2,
    )
    assert (
        len(
            collect_by_key(
                jobs["current_prices"](spark, warehouse_dir), "price_id", "price_value"
            )
        )
        == 2
    )
    assert jobs["orphan_fact_report"](spark, warehouse_dir).isEmpty()
    assert (
        collect_by_key(
            jobs["quality_summary"](spark, warehouse_dir), "category", "share_pct"
        )["OK"]
        == 50
    )

    second_day_df = read_facts(spark, warehouse_dir, start=at(DAY))
    assert [fact.max_fault_num for fact in second_day_df.collect()] == [3]
    assert len(second_day_df.inputFiles()) == 1
