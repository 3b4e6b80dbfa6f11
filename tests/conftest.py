"""Shared fixtures for the Spark session and test data archives."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.archives import write_archive
from tests.support.awkward import generate_edge_case_tables
from voltlake.operators.joins import MAX_BROADCAST_BYTES_SETTING
from voltlake.operators.slicing import MIN_CUT_ROWS_SETTING
from voltlake.session import overridden, configure_session
from voltlake.sinks.parquet import ParquetWarehouse

# The tests run thousands of tiny queries, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Allow one retry per task, since tasks can also be retried on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure_session(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths (key splitting and shuffle joins) on small tables."""
    monkeypatch.setattr("voltlake.operators.joins.FREQUENT_KEYS", 2)
    conf_overrides = {MIN_CUT_ROWS_SETTING: "16", MAX_BROADCAST_BYTES_SETTING: "0"}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
    for name in conf_overrides:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over all archives, using the large-table code paths for the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database_url() -> str:
    """Return the JDBC URL of a new, empty in-memory Derby database in the test JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
