"""Tests for published event values and the reported counts of sent and unsent samples."""

import json
from pathlib import Path

import pytest

from tests.support.archives import read_rows, sample, to_unix_seconds, write_archive
from tests.support.results import collect_rows, run_job_reference_sql
from voltlake.plans.ingest.publishing import PUBLISH_REPORTS, telemetry_publish
from voltlake.sources.payloads import PAYLOAD_FIELDS

ROUNDED_COLUMNS = (
    "power_kw",
    "reactive_power_kvar",
    "grid_in_kw",
    "grid_out_kw",
    "voltage_fluct_pct",
)


def test_publishes_each_complete_sample_once_with_derived_values(
    spark, data_dir, warehouse
):
    messages = collect_rows(telemetry_publish(spark, data_dir, warehouse.root))
    expected = run_job_reference_sql(data_dir, telemetry_publish, "unrounded_events")
    events_by_id = {event["sample_id"]: event for event in expected}
    assert sorted(message["sample_id"] for message in messages) == sorted(events_by_id)

    for message in messages:
        event, payload = events_by_id[message["sample_id"]], json.loads(
            message["payload"]
        )
        event["epoch_seconds"] = to_unix_seconds(event["sampled_at"])
        assert all(
            message[name] == event[name]
            for name in ("device_id", "power_kw", "fault_num")
        )
        assert list(payload) == [field.name for field in PAYLOAD_FIELDS]
        for name, column, _ in PAYLOAD_FIELDS:
            if column in ROUNDED_COLUMNS and event[column] is not None:
                assert payload[name] == round(payload[name], 2)
                assert payload[name] == pytest.approx(event[column], abs=0.005 + 1e-9)
            else:
                assert payload[name] == event[column]

    files = Path(warehouse.root).glob("outgoing/*/part-*")
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(message["payload"] for message in messages)

    sample_count = len(
        {row["sample_id"] for row in read_rows(data_dir, "sensor_samples")}
    )
    (report,) = warehouse.read(PUBLISH_REPORTS).collect()
    assert (report.sent, report.not_sent) == (
        len(events_by_id),
        sample_count - len(events_by_id),
    )
    assert report.error_rate_pct == (
        100 * report.not_sent / sample_count if sample_count else None
    )


def test_publish_counts_messages_without_scanning_outbox(
    spark, tmp_path, warehouse, monkeypatch
):
    counted_files = []
    dataframe_cls = type(spark.range(0))
    original_count = dataframe_cls.count

    def count_spy(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    telemetry_publish(
        spark, write_archive(tmp_path, sensor_samples=[sample(1, 0)]), warehouse.root
    )
    assert any("/outgoing/" in file for file in counted_files)
    assert not any("/outbox/" in file for file in counted_files)


@pytest.mark.parametrize(
    ("samples", "sent", "not_sent"),
    [
        (
            [sample(1, 0), sample(2, 0, device_id=None), sample(3, 5, current_a=None)],
            2,
            1,
        ),
        ([sample(1, 0, sampled_at=None), sample(2, 5, voltage_v=None)], 0, 2),
    ],
    ids=["some complete", "none complete"],
)
def test_publish_report_counts_distinct_samples_per_run(
    spark, tmp_path, warehouse, samples, sent, not_sent
):
    for name, rows in {"first": [sample(9, 0)], "second": 2 * samples}.items():
        archive = write_archive(tmp_path / name, sensor_samples=rows)
        messages_df = telemetry_publish(spark, archive, warehouse.root)
    reports = warehouse.read(PUBLISH_REPORTS).select("sent", "not_sent").collect()
    assert sorted(reports) == sorted([(1, 0), (sent, not_sent)])
    assert messages_df.count() == sent


@pytest.mark.usefixtures("as_if_large")
def test_skewed_device_with_only_incomplete_samples_publishes_nothing(
    spark, tmp_path, warehouse
):
    samples = [sample(n, n, power_factor=None) for n in range(200)]
    archive = write_archive(tmp_path, sensor_samples=samples)
    assert telemetry_publish(spark, archive, warehouse.root).isEmpty()
    (report,) = warehouse.read(PUBLISH_REPORTS).collect()
    assert (report.sent, report.not_sent, report.error_rate_pct) == (0, 200, 100)
