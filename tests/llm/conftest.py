"""Fixtures that force the large-corpus code paths on small corpora."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from voltlake.session import overridden


@pytest.fixture
def without_broadcasts(
    spark: SparkSession, as_if_large: None, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force shuffle joins on tables that grow with the corpus, and disable partition coalescing."""
    monkeypatch.setattr("voltlake.llm.runtime.MAX_BROADCAST_KEYS", 0)
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the defaults, then with broadcasts disabled and every repeated key salted."""
    if request.param == "large":
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr("voltlake.llm.lanes.LANE_ROWS", 1)
