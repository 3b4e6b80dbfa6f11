"""Test exact deduplication against reference SQL, including across runs and on hash collisions."""

from pathlib import Path

import pytest

from tests.llm.support import create_documents_df, read_sample_table, run_reference_sql
from tests.support.results import assert_same_rows, collect_rows
from voltlake.llm.exact_duplicates import ExactDeduplicator, find_exact_duplicates
from voltlake.llm.queries import exact_duplicate_groups

LONG_TEXT = "long text " * 100_000
EDGE_CASE_ROWS = [
    (1, "Same Text"),
    (2, "same text"),
    (2, "same text"),
    (3, "same  text"),
    (4, "ÉCOLE"),
    (5, "école"),
    (6, "École"),
    (7, None),
    (8, ""),
    (None, "same text"),
    (None, "nameless"),
    (-9, LONG_TEXT),
    (10, LONG_TEXT.upper()),
    (11, LONG_TEXT + "."),
]


def assert_matches_reference_sql(decisions_df, documents):
    assert_same_rows(
        collect_rows(decisions_df),
        run_reference_sql("exact_duplicate_groups", documents=documents),
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    documents = read_sample_table(sample_dir, "documents")
    assert_matches_reference_sql(exact_duplicate_groups(spark, sample_dir), documents)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input_match_reference_sql(spark, either_path, rows):
    documents_df = create_documents_df(spark, rows)
    assert_matches_reference_sql(
        find_exact_duplicates(documents_df), documents_df.toArrow()
    )


def test_streaming_state_handles_restart_replay_and_key_collisions(
    spark, either_path, tmp_path: Path
):
    source_dir = str(tmp_path / "source folder")
    state_dir = tmp_path / "state"
    # A one-byte key guarantees collisions among these 600 distinct texts.
    deduplicator = ExactDeduplicator(spark, source_dir, str(state_dir), key_bytes=1)
    for doc_ids in (range(500, 1000), [*range(300), *range(1000, 1200)]):
        batch_df = create_documents_df(
            spark, [(doc_id, f"Text {doc_id % 600}") for doc_id in doc_ids]
        )
        batch_df.write.mode("append").parquet(source_dir)
        deduplicator.catch_up()
    # Delete the last batch's commit files to force a replay.
    for filename in ("1", ".1.crc"):
        (state_dir / "progress" / "commits" / filename).unlink()
    deduplicator.catch_up()

    assert_matches_reference_sql(
        deduplicator.decisions(), spark.read.parquet(source_dir).toArrow()
    )
    second_batch_df = spark.read.parquet(str(state_dir / "ledger" / "batch=1"))
    assert second_batch_df.count() == 500
    assert (
        second_batch_df.where("id < 300 AND witness_id NOT BETWEEN 500 AND 999").count()
        == 0
    )
    assert second_batch_df.where("collision IS NOT NULL").count() > 0
    assert list(
        state_dir.glob("progress/state/**/*.changelog")
    ), "the state isn't kept in RocksDB"
