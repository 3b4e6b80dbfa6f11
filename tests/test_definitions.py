"""Compare each job with its reference SQL, if any, on typical, edge-case and empty tables."""

import pytest

from tests.support.results import assert_matches_job_sql
from voltlake.catalog import discover_jobs, load_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}


@pytest.mark.parametrize(
    "job", JOBS_WITH_REFERENCE_SQL.values(), ids=JOBS_WITH_REFERENCE_SQL
)
def test_job_matches_reference_sql(spark, job, data_dir):
    assert_matches_job_sql(job(spark, data_dir), job, data_dir)
