"""Helpers for building small test corpora. All text is synthetic."""

import random
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltlake import llm

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id node key size text_sha256 kept class_id bucket mix _mix _pool _plan _copy host cohorts "
    "content payload score label lot vector cell tokens"
).split()


def random_words(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents with extra conflicting columns. ``lang`` and ``source`` default to null."""
    return with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def read_sample_table(sample_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(sample_dir, f"{table_name}.parquet"))


def read_sample_column(sample_dir: str, table_name: str, column: str) -> dict:
    """Return one column of a sample table as a dict keyed by the ID in the first column."""
    table = read_sample_table(sample_dir, table_name)
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_reference_sql(query_name: str, **tables: pa.Table) -> list[dict]:
    """Run one of the package's SQL files in DuckDB on the given tables and return the rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        query = (files(llm) / f"{query_name}.sql").read_text(encoding="utf-8")
        return connection.sql(query).to_arrow_table().to_pylist()
