"""Tests for the CLI and the Spark session it runs jobs in."""

import logging
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.results import collect_by_key
from voltlake import cli
from voltlake.catalog import discover_jobs
from voltlake.plans.ingest.messages import quality_metrics_stream
from voltlake.session import CHECKPOINT_SETTING, get_shared_dir
from voltlake.streaming.progress import ProgressLogger


def test_all_jobs_are_listed_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for name in discover_jobs():
        assert name in help_text and f"`{name}`" in readme


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "pages")
    time_range = ["--start", "2024-02-29", "--end", "2024-03-02"]
    options = [
        "--data-dir",
        awkward_dir,
        *time_range,
        "--page-size",
        "7",
        "--output",
        output_dir,
    ]
    cli.main(["fact_detail_page", *options])
    assert (
        collect_by_key(
            spark.read.parquet(output_dir).groupBy("page").count(), "page", "count"
        )[2]
        == 7
    )


@pytest.mark.usefixtures("spark")
def test_cli_prints_result_without_output_dir(awkward_dir, capsys):
    cli.main(["quality_summary", "--data-dir", awkward_dir])
    assert "ALL_INVALID" in capsys.readouterr().out


def test_progress_logger_logs_micro_batches(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "voltlake")
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        quality_metrics_stream(spark, awkward_dir)
        deadline = time.monotonic() + 30
        while "ended: without error" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert "ingest_totals, batch 0: 347 rows" in caplog.text


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_configured_shared_dir():
    configured_session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///scratch/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))
