"""Tests for the end-to-end corpus pipeline and each stage's handling of edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df, random_words, read_sample_column
from tests.support.results import collect_rows

BASE_WORDS = random_words("story", 200, "fgjkqvxz")
EDGE_CASE_ROWS = [
    (1, " ".join(BASE_WORDS), "en", "a"),
    (2, " ".join(BASE_WORDS).upper(), "en", "b"),
    (3, " ".join(BASE_WORDS[:-3]), None, None),
    (4, None, None, "a"),
    (5, "", "en", "a"),
    (6, "a row that comes twice", "en", "c"),
    (6, "a row that comes twice", "en", "c"),
    (None, "a row without an id", "en", "c"),
    # Synthetic toxic text, using words that are labelled toxic in the sample data.
    (7, "stupid idiot, worthless trash, pathetic loser", "en", "a"),
    (8, " ".join(random_words("long", 50_000, "fgjkqvxz")), "en", "d"),
]
EXPECTED_IDS_BY_STAGE = {
    "toxicity": [1, 2, 3, 4, 5, 6, 6, None, 8],
    "exact_dedup": [2, 3, 5, 6, None, 7, 8],
    "near_dedup": [1, 4, 6, None, 7, 8],
    # The long document's source has a sampling rate just under 1.5; all others hit the cap.
    "source_mixing": [1, 2, 3, 4, 5, 6, 6, None, 7] * 2 + [8],
    "sentencepiece_encoding": [row[0] for row in EDGE_CASE_ROWS],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, documents_df, sample_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        EXPECTED_IDS_BY_STAGE[name]
    )
    assert (
        result_df.dtypes == documents_df.dtypes
        or stage is corpus_pipeline.encode_tokens
    )
    assert stage(spark, create_documents_df(spark, []), sample_dir).collect() == []


def test_pipeline_filters_deduplicates_and_encodes_sample_corpus(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    toxic_ids = {
        doc_id
        for doc_id, label in read_sample_column(sample_dir, "labels", "toxic").items()
        if label
    }
    rows = collect_rows(corpus_pipeline.run(spark, sample_dir))
    counts_by_id = Counter(row["doc_id"] for row in rows)
    assert set(counts_by_id.values()) == {1, 2} and len(counts_by_id) > len(texts) / 2
    assert len({texts[doc_id].lower() for doc_id in counts_by_id}) == len(counts_by_id)
    assert len(toxic_ids & counts_by_id.keys()) <= 0.1 * len(toxic_ids)
    assert all(row["parity"] and row["n_tokens"] == len(row["ids"]) > 0 for row in rows)
