"""The Parquet and JDBC warehouses store the same rows, and their writes are idempotent."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support.archives import DAY, at
from tests.support.failures import fail_first_task_attempt, simulate_interrupted_merge
from tests.support.results import collect_by_key
from voltlake.schemas import to_ddl
from voltlake.sinks.jdbc import JdbcWarehouse
from voltlake.sinks.table import Table

NOTES_TABLE = Table(
    "notes",
    {"number": "int", "time": "timestamp_ntz", "text": "string"},
    key=("number",),
    date_sql="time",
)
NOTE_LOG_TABLE = replace(NOTES_TABLE, name="note_log", per_load=True)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        rows, to_ddl(NOTES_TABLE.columns)
    ).coalesce(2)


@pytest.fixture(params=["parquet", "jdbc"])
def any_warehouse(request, spark, warehouse, database_url):
    return (
        warehouse if request.param == "parquet" else JdbcWarehouse(spark, database_url)
    )


def texts(df):
    return collect_by_key(df, "number", "text")


def list_partition_files(warehouse, pattern):
    return set(Path(warehouse.path(NOTES_TABLE)).glob(f"{pattern}/*.parquet"))


def test_upsert_replaces_by_key_and_is_idempotent(any_warehouse, notes):
    any_warehouse.create(NOTES_TABLE)
    assert texts(any_warehouse.read(NOTES_TABLE)) == {}
    any_warehouse.upsert(
        NOTES_TABLE, notes((1, at(0), "one"), (2, at(0), "two"), (3, at(DAY), "three"))
    )
    for _ in range(2):
        any_warehouse.create(NOTES_TABLE)
        any_warehouse.upsert(NOTES_TABLE, notes((2, at(0), None), (4, None, "four")))
    assert texts(any_warehouse.read(NOTES_TABLE)) == {
        1: "one",
        2: None,
        3: "three",
        4: "four",
    }


def test_append_is_idempotent_per_load_id(any_warehouse, notes):
    any_warehouse.create(NOTE_LOG_TABLE)
    for load_id, number in (("a", 1), ("b", 2), ("b", 2)):
        any_warehouse.append(
            NOTE_LOG_TABLE, notes((number, at(0.000001), load_id)), load_id
        )
    stored_rows = (
        any_warehouse.read(NOTE_LOG_TABLE).select(*NOTE_LOG_TABLE.columns).collect()
    )
    assert sorted(stored_rows) == [(1, at(0.000001), "a"), (2, at(0.000001), "b")]


def test_failed_tasks_leave_no_partial_writes(any_warehouse, notes):
    any_warehouse.create(NOTES_TABLE)
    any_warehouse.upsert(
        NOTES_TABLE,
        fail_first_task_attempt(notes((1, at(0), "old"), (2, at(0), "old"))),
    )
    any_warehouse.upsert(
        NOTES_TABLE,
        fail_first_task_attempt(notes((2, at(0), "new"), (3, at(0), "new"))),
    )
    assert texts(any_warehouse.read(NOTES_TABLE)) == {1: "old", 2: "new", 3: "new"}


def test_jdbc_upsert_replaces_nul_characters(spark, database_url, notes):
    database = JdbcWarehouse(spark, database_url)
    database.create(NOTES_TABLE)
    database.upsert(NOTES_TABLE, notes((1, at(0), "a\0b")))
    assert texts(database.read(NOTES_TABLE)) == {1: "a\N{REPLACEMENT CHARACTER}b"}


def test_conform_applies_defaults_and_drops_incomplete_rows(notes):
    strict_table = replace(
        NOTES_TABLE, required=("time",), defaults={"text": "'blank'"}
    )
    df = notes((1, at(0), None), (2, None, "no time"), (3, at(0), "given"))
    assert texts(strict_table.conform(df)) == {1: "blank", 3: "given"}
    assert texts(strict_table.conform(df.drop("text"))) == {1: "blank", 3: "blank"}


def test_upsert_does_not_rewrite_other_partitions(warehouse, notes):
    warehouse.replace(
        NOTES_TABLE, notes((1, at(0), "one"), (2, at(DAY), "two"), (3, None, "three"))
    )
    first_day_files = list_partition_files(warehouse, "*2024-03-02")
    warehouse.upsert(NOTES_TABLE, notes((2, at(DAY), "changed"), (4, None, "four")))
    assert (
        first_day_files
        and list_partition_files(warehouse, "*2024-03-02") == first_day_files
    )
    assert texts(warehouse.read(NOTES_TABLE, [date(2024, 3, 3)])) == {2: "changed"}
    assert texts(warehouse.read(NOTES_TABLE, [None])) == {3: "three", 4: "four"}


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    warehouse.replace(NOTES_TABLE, notes((1, at(0), "one")))
    failing_df = notes((1, at(0), "new"), (2, at(0), "new")).where(
        "assert_true(number < 2) IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace(NOTES_TABLE, failing_df)
    assert texts(warehouse.read(NOTES_TABLE)) == {1: "one"}


def test_next_merge_completes_interrupted_partition_swap(warehouse, notes):
    warehouse.upsert(NOTES_TABLE, notes((1, at(0), "one"), (2, at(0), "two")))
    warehouse.upsert(NOTES_TABLE, notes((2, at(0), "new")))
    simulate_interrupted_merge(warehouse, NOTES_TABLE)
    warehouse.upsert(NOTES_TABLE, notes((3, at(DAY), "three")))
    assert texts(warehouse.read(NOTES_TABLE)) == {1: "one", 2: "new", 3: "three"}


def test_unpartitioned_table_is_overwritten_even_by_empty_input(warehouse, notes):
    unpartitioned_table = replace(NOTES_TABLE, date_sql=None)
    warehouse.replace(unpartitioned_table, notes((1, at(0), "one")))
    assert texts(warehouse.store(unpartitioned_table, notes((2, at(DAY), "two")))) == {
        2: "two"
    }
    assert texts(warehouse.store(unpartitioned_table, notes())) == {}


def test_insert_missing_does_not_rewrite_existing_rows(warehouse, notes):
    warehouse.insert_missing(
        NOTE_LOG_TABLE, notes((1, at(0), "old"), (None, at(0), "old"))
    )
    existing_files = set(warehouse.read(NOTE_LOG_TABLE).inputFiles())
    warehouse.insert_missing(
        NOTE_LOG_TABLE, notes(*((key, at(0), "new") for key in (1, 2, None)))
    )
    assert existing_files < set(warehouse.read(NOTE_LOG_TABLE).inputFiles())
    assert texts(warehouse.read(NOTE_LOG_TABLE)) == {1: "old", 2: "new", None: "old"}


def test_insert_missing_does_not_commit_task_files_from_crashed_job(warehouse, notes):
    df = notes((1, at(0), "one"))
    df.write.parquet(
        f"{warehouse.path(NOTE_LOG_TABLE)}/_temporary/0/task_0/partition_date=2024-03-02"
    )
    warehouse.insert_missing(NOTE_LOG_TABLE, df)
    assert texts(warehouse.read(NOTE_LOG_TABLE)) == {1: "one"}


def test_created_table_is_plain_parquet_with_declared_schema(spark, warehouse, notes):
    warehouse.create(NOTES_TABLE)
    empty_df = spark.read.parquet(warehouse.path(NOTES_TABLE))
    assert dict(empty_df.dtypes) == NOTES_TABLE.columns and empty_df.isEmpty()
    warehouse.upsert(NOTES_TABLE, notes((1, at(0), "one")))
    stored_df = spark.read.parquet(warehouse.path(NOTES_TABLE))
    assert stored_df.collect() == [(1, at(0), "one", date(2024, 3, 2))]
