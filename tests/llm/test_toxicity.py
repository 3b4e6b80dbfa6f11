"""Tests that CRF marginals match brute force and the classifier generalizes to held-out data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, random_words, read_sample_table
from tests.support.results import collect_rows
from voltlake.llm.crf import START_STATE, ChainModel, TokenSequences
from voltlake.llm.queries import document_toxicity
from voltlake.llm.toxicity import ToxicityModel, assess_toxicity, fit_toxicity

# Synthetic toxic words. Their letters never appear in the generated filler text.
TOXIC_WORDS = ["zurq", "vyxxt", "wrützy"]
TOKEN_SEQUENCES = TokenSequences(
    np.random.default_rng(0).integers(6, size=(2, 11)), np.array([3, 0, 1, 7])
)


def make_labelled_texts(count: int) -> list[tuple[str, int]]:
    rng, examples = random.Random(0), []
    for i in range(count):
        words, is_toxic = random_words(i, 40), i % 4 == 0
        for toxic_word in rng.choices(TOXIC_WORDS, k=rng.randint(1, 3) * is_toxic):
            words.insert(rng.randrange(40), toxic_word)
        examples.append((" ".join(words), int(is_toxic)))
    return examples


def make_random_crf() -> ChainModel:
    rng = np.random.default_rng(1)
    return ChainModel(rng.normal(size=6), rng.normal(size=(3, 2)))


def enumerate_tag_sequences(model: ChainModel) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible tag assignments for ``TOKEN_SEQUENCES`` and their probabilities."""
    tags = np.array(
        list(itertools.product((0, 1), repeat=TOKEN_SEQUENCES.counts.sum()))
    )
    previous_tags = np.roll(tags, 1, axis=1)
    previous_tags[:, TOKEN_SEQUENCES.firsts] = START_STATE
    emissions = tags @ model.weights[TOKEN_SEQUENCES.features].sum(axis=0)
    scores = emissions + model.transitions[previous_tags, tags].sum(axis=1)
    return tags, np.exp(scores) / np.exp(scores).sum()


def test_marginals_match_brute_force():
    tags, probabilities = enumerate_tag_sequences(make_random_crf())
    np.testing.assert_allclose(
        make_random_crf().marginals(TOKEN_SEQUENCES), probabilities @ tags
    )


def test_gradients_match_finite_differences():
    model = make_random_crf()
    target_index = 1234
    epsilon = 1e-6
    tags, probabilities = enumerate_tag_sequences(model)
    for parameter, gradient in zip(
        vars(model).values(), model.gradients(TOKEN_SEQUENCES, tags[target_index])
    ):
        for index in np.ndindex(parameter.shape):
            parameter[index] += epsilon
            loss_delta = np.log(
                probabilities[target_index]
                / enumerate_tag_sequences(model)[1][target_index]
            )
            parameter[index] -= epsilon
            assert gradient[index] == pytest.approx(loss_delta / epsilon, abs=1e-4)


def test_classifier_generalizes_to_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_table(sample_dir, "labels").to_pylist()
    }
    rows = collect_rows(document_toxicity(spark, sample_dir))
    assert len(rows) == read_sample_table(sample_dir, "documents").num_rows
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    held_out = [
        (labels.get(row["doc_id"]), row["score"]) for row in rows if row["held_out"]
    ]
    clean_scores, toxic_scores = (
        np.array([s for label, s in held_out if label == target]) for target in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.9
    assert np.mean(toxic_scores >= 0.5) >= 0.6 and np.mean(clean_scores >= 0.5) <= 0.05


def test_scores_and_span_offsets_on_edge_cases(spark):
    examples = [
        *make_labelled_texts(200),
        (None, 1),
        ("", 1),
        ("zurq", None),
        *[("copied", 0)] * 9,
    ]
    model = fit_toxicity(spark.createDataFrame(examples, "text string, toxic int"))
    long_text = " ".join(random_words("long", 150_000))
    texts = [
        None,
        "",
        "?!",
        "é🦜 abc ZURQ, def",
        "é🦜 abc ZURQ, def",
        long_text,
        f"{long_text} wrützy",
    ]
    documents_df = create_documents_df(spark, [(None, text) for text in texts])
    results = [
        row[0] for row in documents_df.select(assess_toxicity("text", model)).collect()
    ]
    span_texts = [
        [text[s.start : s.end] for s in result.spans]
        for text, result in zip(texts, results)
    ]
    assert span_texts == [[], [], [], ["ZURQ"], ["ZURQ"], [], ["wrützy"]]
    assert [result.score >= 0.5 for result in results] == list(map(bool, span_texts))
    assert results[3] == results[4] and results[0] == results[1] == results[2]


def test_fit_uses_annotated_spans_instead_of_inferring_them():
    texts = [
        f"{' '.join(random_words(n, 9))} {'zurq you' if n % 2 else 'fine'} then"
        for n in range(60)
    ]
    spans = [[(len(text) - 13, len(text) - 5)] * ("zurq" in text) for text in texts]
    model = ToxicityModel.fit(texts, list(map(bool, spans)), spans)
    [result] = model.assess(pa.array(["abc zurq you then"])).to_pylist()
    assert [(span["start"], span["end"]) for span in result["spans"]] == [(4, 12)]


def test_fit_supports_partial_span_annotations(spark):
    # These synthetic texts are labelled clean, so only the span annotations flag "quux" as toxic.
    texts = [f"{' '.join(random_words(n, 9))} quux then" for n in range(30)]
    annotated = [
        (text, 0, [(len(text) - 9, len(text) - 5), (None, 3), None]) for text in texts
    ]
    unannotated = [(text, label, None) for text, label in make_labelled_texts(200)]
    schema = "text string, toxic int, marks array<struct<start: int, end: int>>"
    model = fit_toxicity(
        spark.createDataFrame(annotated + unannotated, schema), spans_column="marks"
    )
    [result] = model.assess(pa.array(["abc quux then zurq def"])).to_pylist()
    assert [(span["start"], span["end"]) for span in result["spans"]] == [
        (4, 8),
        (14, 18),
    ]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df.withColumn("toxic", F.lit(1)))
    assert empty_df.select(assess_toxicity("text", model)).collect() == []
    [result] = model.assess(pa.array(["zurq"])).to_pylist()
    assert result["score"] < 0.5 and result["spans"] == []
