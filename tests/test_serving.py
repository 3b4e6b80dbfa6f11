"""The dashboard reads the output of batch and streaming jobs, and its foreign keys resolve."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.archives import (
    DAY,
    append_rows,
    at,
    event,
    make_message,
    make_reading,
    write_archive,
)
from tests.support.results import assert_same_rows, collect_by_key, collect_rows
from voltlake.catalog import discover_jobs
from voltlake.plans.dashboard.tiles import TILES
from voltlake.plans.star.repair import QUARANTINED_FACTS
from voltlake.sinks.layers import STAR_PRICES, ZONE_FACTS

JOBS = discover_jobs()
PRICE_COLUMN = "electricity_price_gbp_per_kwh"
METERS = [
    {"device_id": 1, "grid_zone": "north"},
    {"device_id": 2, "grid_zone": "south"},
]


def location(location_id, name, start, end=None, zone="north"):
    validity = {"effective_date": at(start), "expiry_date": end and at(end)}
    return {
        "location_id": location_id,
        "grid_zone": zone,
        "location_name": name,
        **validity,
    }


def test_dashboard_reflects_star_load_upsert_and_backfill(spark, tmp_path, warehouse):
    changes = [
        {
            "change_id": 7,
            "grid_zone": "north",
            "location_name": "Old",
            "changed_at": at(-DAY),
        },
        {
            "change_id": 8,
            "grid_zone": "north",
            "location_name": "New",
            "changed_at": at(30),
        },
    ]
    readings = [
        make_reading(2**63 - 1, 40, price_gbp=0.1),
        make_reading(-(2**63), 40, price_gbp=0.9, device_id=2, power_kw=20.0),
        make_reading(-1, 60, price_gbp=0.2, power_kw=80.0),
    ]
    update = {
        "update_id": 1,
        "location_id": 7,
        "aggregated_timestamp": at(0),
        "price_id": 404,
    }
    tables = {"meters": METERS, "zone_changes": changes, "meter_readings": readings}
    archive = write_archive(
        tmp_path, **tables, fact_updates=[update | {"avg_power_kw": 200.0}]
    )

    def run_report(job_name):
        return JOBS[job_name](spark, warehouse.root)

    def get_avg_power():
        return collect_by_key(run_report("dashboard_refresh"), "scope", "avg_power_kw")[
            "all"
        ]

    facts = JOBS["zone_star_load"](spark, archive, warehouse.root)
    assert collect_by_key(facts, "avg_power_kw", "location_id") == {
        50: 7,
        20: None,
        80: 8,
    }
    dataset = run_report("star_dataset_export")
    assert collect_by_key(dataset, "avg_power_kw", "location_name") == {
        50: "Old",
        20: None,
        80: "New",
    }
    assert collect_by_key(dataset, "avg_power_kw", "price_value") == {
        50: 0.1,
        20: 0.1,
        80: 0.2,
    }
    assert (
        collect_by_key(run_report("latest_facts"), "row_num", "avg_power_kw")[1] == 80
    )
    assert run_report("kpi_trend").count() == 2 and get_avg_power() == 50
    assert run_report("orphan_fact_report").isEmpty()

    JOBS["fact_upsert_merge"](spark, archive, warehouse.root)
    assert get_avg_power() == 100
    [orphan] = run_report("orphan_fact_report").collect()
    assert 404 in tuple(orphan)

    JOBS["minute_fact_backfill"](spark, archive, warehouse.root)
    assert get_avg_power() == (35 + 80) / 2


def test_late_price_updates_foreign_keys_of_facts_on_later_days(
    spark, tmp_path, warehouse
):
    messages = [
        event(0, 0, **{PRICE_COLUMN: 0.1}),
        event(1, DAY),
        event(2, 2 * DAY, **{PRICE_COLUMN: 0.2}),
    ]
    locations = [location(5, "North", -DAY, 2 * DAY)]
    archive = write_archive(
        tmp_path, topic_messages=messages, meters=METERS, stored_locations=locations
    )
    JOBS["topic_to_dashboard_stream"](spark, archive, warehouse.root)
    append_rows(archive, "topic_messages", [event(3, 60, **{PRICE_COLUMN: 0.2})])
    JOBS["topic_to_dashboard_stream"](spark, archive, warehouse.root)

    dataset = JOBS["star_dataset_export"](spark, warehouse.root)
    actual = dataset.select("aggregated_timestamp", "price_value", "location_name")
    assert sorted(actual.collect()) == [
        (at(0), 0.1, "North"),
        (at(60), 0.2, "North"),
        (at(DAY), 0.2, "North"),
        (at(2 * DAY), 0.2, None),
    ]
    expiry_dates = collect_by_key(
        warehouse.read(STAR_PRICES), "price_value", "expiry_date"
    )
    assert expiry_dates == {0.1: at(60), 0.2: None}


def test_refresh_cycle_stores_tiles_from_final_stage(spark, awkward_dir, warehouse):
    stages = JOBS["warehouse_refresh_cycle"](spark, awkward_dir, warehouse.root)
    fact_count = (
        stages.where("stage = 'backfilled'").select(F.sum("fact_rows")).first()[0]
    )
    assert (
        collect_by_key(warehouse.read(TILES), "scope", "fact_rows")["all"] == fact_count
    )


def test_integrity_repair_is_idempotent(spark, awkward_dir, warehouse):
    repair = JOBS["warehouse_integrity_repair"]
    tables = (ZONE_FACTS, STAR_PRICES, QUARANTINED_FACTS)
    outcomes = collect_by_key(
        repair(spark, awkward_dir, warehouse.root), "fact_id", "outcome"
    )
    rejected = {
        key: value
        for key, value in outcomes.items()
        if value in ("no_key", "duplicate")
    }
    assert (
        rejected
        and collect_by_key(warehouse.read(QUARANTINED_FACTS), "fact_id", "outcome")
        == rejected
    )

    snapshots = [collect_rows(warehouse.read(table)) for table in tables]
    rerun_outcomes = collect_by_key(
        repair(spark, warehouse.root, warehouse.root), "fact_id", "outcome"
    )
    assert rerun_outcomes and rerun_outcomes == dict.fromkeys(
        outcomes.keys() - rejected.keys(), "kept"
    )
    for table, rows in zip(tables, snapshots):
        assert_same_rows(collect_rows(warehouse.read(table)), rows)


def test_bronze_profile_reads_only_requested_time_range(spark, tmp_path, warehouse):
    messages = [event(0, 0), event(1, DAY, wind_kw=4), event(2, DAY)]
    archive = write_archive(tmp_path, topic_messages=messages)
    JOBS["bronze_ingest_stream"](spark, archive, warehouse.root)
    profile = JOBS["bronze_json_profile"](
        spark, warehouse.root, members="wind_kw", start=at(DAY)
    )
    assert profile.collect() == [(date(2024, 3, 3), "wind_kw", 2, 1, 4.0, 4.0, 4.0)]
    assert len(profile.inputFiles()) == 1


@pytest.mark.parametrize("is_relational", [False, True], ids=["parquet", "jdbc"])
def test_events_without_voltage_reach_bronze_and_gold_but_not_silver(
    spark, tmp_path, database_url, is_relational
):
    messages = [
        make_message(
            n,
            {
                "timestamp": 1_700_000_000 + 60 * n,
                "power_kw": 100.0 + n,
                PRICE_COLUMN: 0.15,
            },
        )
        for n in range(3)
    ]
    archive = write_archive(tmp_path, topic_messages=messages)
    url = database_url if is_relational else None
    checks = JOBS["relational_warehouse_checks"](spark, archive, jdbc_url=url).collect()
    metrics = {(row.check, row.item): row.value for row in checks}
    layers = ("bronze_raw_data", "silver_validated_data", "fact_grid_metrics")
    assert [metrics["layer_rows", layer] for layer in layers] == [3, 0, 3]
    assert [metrics["newest_facts", rank] for rank in "123"] == [102, 101, 100]
    assert metrics["current_prices", "1"] == 0.15
    assert (
        metrics["headline", "all.avg_power_kw"],
        metrics["headline", "all.alert"],
    ) == (101, 0)


@pytest.mark.usefixtures("as_if_large")
def test_warehouse_checks_list_all_current_prices_but_only_latest_facts(
    spark, tmp_path
):
    messages = [event(n, 60 * n, **{PRICE_COLUMN: (n + 1) / 100}) for n in range(20)]
    archive = write_archive(tmp_path, topic_messages=messages)
    checks = JOBS["relational_warehouse_checks"](spark, archive).collect()
    prices = {row.item: row.value for row in checks if row.check == "current_prices"}
    assert prices == {str(20 - n): (n + 1) / 100 for n in range(20)}
    assert sum(row.check == "newest_facts" for row in checks) == 5


def test_fact_location_as_of_matches_hand_computed_values(spark, tmp_path):
    other_zone_location = location(3, "Far", 0, zone="south")
    locations = [
        location(1, "Old", 0, 120),
        location(2, "New", 120),
        other_zone_location,
    ]
    facts = [
        {"fact_id": fact_id, "location_id": 1, "aggregated_timestamp": at(seconds)}
        for fact_id, seconds in enumerate((-60, 60, 120))
    ]
    archive = write_archive(tmp_path, stored_facts=facts, stored_locations=locations)
    result = JOBS["fact_location_as_of"](spark, archive)
    assert collect_by_key(result, "fact_id", "location_name") == {
        0: None,
        1: "Old",
        2: "New",
    }


def test_watermark_delay_profile_matches_hand_computed_values(spark, tmp_path):
    times = (0, 100, 96, 50)
    readings = [
        make_reading(n, time, received_at=at(200 + n)) for n, time in enumerate(times)
    ]
    archive = write_archive(tmp_path, meter_readings=readings)
    profile = JOBS["watermark_delay_profile"](spark, archive).collect()
    counts = {
        row.delay_seconds: (row.late_readings, row.lost_readings) for row in profile
    }
    assert [counts[delay] for delay in (0, 5, 30, 60)] == [
        (2, 1),
        (1, 1),
        (1, 1),
        (0, 0),
    ]


def test_meter_register_audit_matches_hand_computed_values(spark, tmp_path):
    readings = [
        make_reading(n, n, device_id=device)
        for n, device in enumerate((1, 3, 9, 9, None))
    ]
    archive = write_archive(
        tmp_path,
        meters=[*METERS, {"device_id": 3}],
        meter_readings=readings,
        stored_locations=[location(1, "North", 0)],
    )
    assert sorted(JOBS["meter_register_audit"](spark, archive).collect()) == [
        (2, "silent", "south", 0),
        (2, "unknown_zone", "south", 0),
        (3, "no_zone", None, 1),
        (9, "unregistered", None, 2),
    ]
