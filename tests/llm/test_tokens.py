"""Tests that encoding, decoding and token counts match the sentencepiece library."""

import math
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import create_documents_df, random_words, read_sample_table
from tests.support.results import collect_by_key
from voltlake.llm import corpus, encoding
from voltlake.llm.encoding import TOKEN_IDS_TYPE, Codec, decode, encode
from voltlake.llm.pieces import PieceType
from voltlake.llm.queries import document_token_counts, document_tokens
from voltlake.llm.token_counts import TokenCounter, count_tokens

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces\tand\nbreaks ",
    "<s> </s> <unk> <0x41>",
    "a▁marker▁",
    "🦜🦜 \x00 ｆｕｌｌ ﬁ 漢字",
    "x" + " " * 37 + "1",
    "=" * 99,
    "a" * 3001,
]


@cache
def byte_pair_model() -> bytes:
    return Path(
        os.environ[corpus.TOKENIZER_DIR_ENV_VAR], corpus.TOKENIZER_FILE
    ).read_bytes()


@cache
def unigram_model() -> bytes:
    """Convert the BPE model to unigram, with rank-based scores that sum exactly and often tie."""
    proto = ModelProto.FromString(byte_pair_model())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for rank, piece in enumerate(proto.pieces):
        if piece.type == PieceType.NORMAL:
            piece.score = -round(2 * math.log(rank)) / 2
    return proto.SerializeToString()


@cache
def tiny_model() -> bytes:
    """Build a small unigram model with NFKC rules, a user-defined symbol and no byte fallback."""
    proto = ModelProto()
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nfkc"
    ).serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        normalizer_proto
    ).normalizer_spec.precompiled_charsmap
    proto.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    proto.pieces.add(piece="<s>", type=PieceType.CONTROL)
    proto.pieces.add(piece="[sep]", type=PieceType.USER_DEFINED)
    scores = {
        "▁": -1,
        "a": -1,
        "b": -1,
        "f": -1,
        "ab": -2,
        "ba": -2,
        "▁a": -2,
        "aab": -3,
        "bc": -4,
    }
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto.SerializeToString()


@cache
def tools(model) -> tuple[Codec, TokenCounter, SentencePieceProcessor]:
    return (
        Codec(model()),
        TokenCounter(model()),
        SentencePieceProcessor(model_proto=model()),
    )


def assert_matches_sentencepiece(model, texts: list[str]) -> None:
    codec, counter, reference = tools(model)
    ids = reference.encode(texts)
    assert codec.encode(pa.array(texts)).to_pylist() == [
        {"ids": i, "parity": True} for i in ids
    ]
    assert codec.decode(pa.array(ids, TOKEN_IDS_TYPE)).to_pylist() == [
        reference.decode(i) for i in ids
    ]
    assert counter.count(pa.array(texts)).field("n_tokens").to_pylist() == list(
        map(len, ids)
    )


@pytest.mark.parametrize("model", [byte_pair_model, unigram_model, tiny_model])
def test_edge_case_and_sample_texts_match_sentencepiece(model, sample_dir):
    sample_texts = read_sample_table(sample_dir, "documents")["text"].to_pylist()
    assert_matches_sentencepiece(model, EDGE_CASE_TEXTS + sample_texts)


@pytest.mark.parametrize("model", [byte_pair_model, unigram_model, tiny_model])
@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aabbc  é1.\n漢🦜", "the", "[sep]"])), min_size=1
    )
)
def test_random_texts_match_sentencepiece(model, texts):
    assert_matches_sentencepiece(model, ["".join(parts) for parts in texts])


def test_score_ties_prefer_longest_last_piece():
    _, counter, _ = tools(tiny_model)
    # "▁ aab", "▁a ab" and "▁ a a b" all score -4.
    [counts] = counter.count(pa.array(["aab"])).to_pylist()
    assert counts == {"n_tokens": 2, "viterbi_tokens": 2, "viterbi_score": -4.0}


@pytest.mark.parametrize("model", [byte_pair_model, unigram_model, tiny_model])
def test_long_and_short_segment_paths_return_same_counts(model, monkeypatch):
    counter = tools(model)[1]
    texts = pa.array(
        [*EDGE_CASE_TEXTS, "ab[sep]c🦜🦜abc", " ".join(random_words(1, 500, "abcé"))]
    )
    vectorized_counts = counter.count(texts)
    monkeypatch.setattr("voltlake.llm.token_counts.LONG_SEGMENT_BYTES", 0)
    assert counter.count(texts) == vectorized_counts


def test_long_text_without_whitespace_matches_sentencepiece():
    assert_matches_sentencepiece(byte_pair_model, ["a" * 300_001])


def test_parity_check_detects_backend_mismatch(monkeypatch):
    monkeypatch.setattr(encoding, "_merges", lambda model: [])
    encoded = Codec(byte_pair_model()).encode(pa.array(["hello", "1"]))
    assert encoded.field("parity").to_pylist() == [False, True]


def test_sample_corpus_tokens_and_counts_match_sentencepiece(spark, sample_dir):
    documents = read_sample_table(sample_dir, "documents").to_pydict()
    expected_ids = dict(
        zip(documents["doc_id"], tools(byte_pair_model)[2].encode(documents["text"]))
    )
    encoded_df = document_tokens(spark, sample_dir).where("parity AND round_trips")
    assert collect_by_key(encoded_df, "doc_id", "ids") == expected_ids
    counts = collect_by_key(
        document_token_counts(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert counts == {doc_id: len(tokens) for doc_id, tokens in expected_ids.items()}


@pytest.mark.parametrize(
    "texts",
    [[None, "", "same", "same", " ".join(random_words(0, 200_000))], []],
    ids=["odd", "empty"],
)
def test_tokenization_handles_edge_cases_and_empty_input(spark, texts):
    model = byte_pair_model()
    reference = tools(byte_pair_model)[2]
    ids_col = encode("text", model)["ids"]
    documents_df = create_documents_df(spark, [(None, text) for text in texts])
    actual = documents_df.select(
        ids_col, decode(ids_col, model), count_tokens("text", model)["n_tokens"]
    ).collect()
    expected = [(reference.encode(text or ""), text or "") for text in texts]
    assert list(map(tuple, actual)) == [
        (tokens, text, len(tokens)) for tokens, text in expected
    ]


def test_decode_skips_null_control_and_out_of_range_ids():
    codec, _, reference = tools(byte_pair_model)
    ids = [None, [], [1, None, -4, *reference.encode("hello"), 10**6, 2]]
    assert codec.decode(pa.array(ids, TOKEN_IDS_TYPE)).to_pylist() == ["", "", "hello"]
