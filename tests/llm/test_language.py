"""Test the byte network's gradients and language identification on unseen texts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, random_words, read_sample_column
from tests.support.results import collect_rows
from voltlake.llm.byte_network import WINDOW_BYTES, ByteNetwork, softmax
from voltlake.llm.language import fit_language_classifier, identify_language
from voltlake.llm.queries import document_languages
from voltlake.llm.training import draw_balanced_sample

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}


def generate_text(language: str, seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words, ALPHABETS[language]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        param.astype(float) for param in vars(ByteNetwork.random(3, rng)).values()
    ]
    network, step = ByteNetwork(*weights), 1e-7
    windows = rng.integers(256, size=(WINDOW_BYTES, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(softmax(network.logits(windows))[np.arange(5), labels]).mean()

    for param, gradient in zip(
        weights, network.gradients(windows, labels), strict=True
    ):
        direction = rng.normal(size=param.shape) * (gradient != 0)
        base_loss = compute_loss()
        param += step * direction
        assert (compute_loss() - base_loss) / step == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )
        param -= step * direction


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = read_sample_column(sample_dir, "documents", "lang")
    rows = collect_rows(document_languages(spark, sample_dir))
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert {row["doc_id"]: row["held_out"] for row in rows} == expected_held_out
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.98
    )


def test_handles_edge_case_rows_and_classifies_full_text(spark):
    examples = [
        (n, generate_text(language, n, 30), language)
        for n in range(20)
        for language in ALPHABETS
    ]
    examples += [(None, None, "void"), (1, "unlabelled", None)]
    model = fit_language_classifier(create_documents_df(spark, examples), steps=60)
    mostly_greek = f"{generate_text('latin', 'start', 20_000)} {generate_text('greek', 'end', 100_000)}"
    texts = [None, "", "12 + 3 = 15 🦜", "βαδ", "βαδ", "bad cafe", mostly_greek]
    documents_df = create_documents_df(spark, [(None, text) for text in texts])
    predictions = [
        row[0]
        for row in documents_df.select(identify_language("text", model)).collect()
    ]
    assert [row.lang for row in predictions] == [
        "und",
        "und",
        "und",
        "greek",
        "greek",
        "latin",
        "greek",
    ]
    assert [row.score > 0.5 for row in predictions] == [False] * 3 + [True] * 4


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_language_classifier(empty_df)
    assert empty_df.select(identify_language("text", model)).collect() == []
    assert model.identify(pa.array(["text"])).to_pylist() == [
        {"lang": "und", "score": 0.0}
    ]


def test_training_sample_respects_document_and_byte_limits(spark):
    rows = [(n, f"{n:010}", "frequent") for n in range(500)]
    rows += [(n, f"{n:0100}", "wordy") for n in range(50)] + [(0, "copy", "rare")] * 30
    documents_df = create_documents_df(spark, rows)
    sample = draw_balanced_sample(
        documents_df, "text", "lang", max_documents=60, max_bytes=1500
    ).collect()
    assert Counter(row.label for row in sample) == {
        "frequent": 20,
        "wordy": 5,
        "rare": 1,
    }
    repartitioned_sample = draw_balanced_sample(
        documents_df.repartition(5), "text", "lang", 60, 1500
    ).collect()
    assert sorted(repartitioned_sample) == sorted(sample)
