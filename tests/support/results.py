"""Helpers for collecting Spark and DuckDB results and comparing them regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from voltlake.catalog import Job, load_reference_sql
from voltlake.schemas import SCHEMAS

TOLERANCE = 1e-9


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a dict mapping ``key_column`` to ``value_column``. Keys must be unique."""
    rows = df.select(key_column, value_column).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key_column} repeats"
    return dict(rows)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with each archive table registered as a view."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def run_job_reference_sql(
    data_dir: str, job: Job, query_name: str | None = None
) -> list[dict]:
    """Run the job's reference SQL, or the named query stored alongside it, and return the rows."""
    return run_sql(data_dir, load_reference_sql(job, query_name)).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[k], expected_row[k]) for k in actual_row
        )
        assert rows_match, f"\n{actual_row} instead of\n{expected_row}"


def assert_matches_job_sql(df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the DataFrame's column types and rows match the job's reference SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, load_reference_sql(job))
    assert _types(actual) == _types(
        expected
    ), f"\n{_types(actual)} instead of\n{_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so rounding errors don't reorder rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [value for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected
