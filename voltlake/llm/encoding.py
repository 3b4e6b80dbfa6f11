"""SentencePiece encoding and decoding, with the ``tokenizers`` library as the backend.

The backend is rebuilt from the model file: a unigram model from its scores, and a BPE model from
the merges that its scores imply. The ``sentencepiece`` library is used only to verify the results.
"""

import itertools
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, decoders, models, normalizers

from voltlake.llm.batches import (
    CHUNK_BYTES,
    chunk_slices,
    list_array,
    map_texts,
    struct_array,
)
from voltlake.llm.pieces import SPACE_MARKER, PieceType, ModelProto, PieceModel
from voltlake.llm.runtime import ship_library_to_executors

# Segments are deduplicated within a chunk, so larger chunks save more encoding work.
ENCODING_CHUNK_BYTES = 16 * 1024 * 1024
SEGMENTS_PER_CALL = 8192
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    text: Column | str, model: bytes, threads: int = 2, verify: bool = True
) -> Column:
    """Tokenise the full text into a struct of ``ids`` and ``parity`` (null unless ``verify``).

    ``parity`` is true if the ``sentencepiece`` library produces the same normalised text and the
    same ids for every segment. Null and empty texts produce no ids, and special token names are
    encoded as ordinary text. The result depends only on the text, not on row ids, duplicates or
    other columns. Each Python worker uses ``threads`` threads, fixed by the first job it runs.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _get_codec(model, threads).encode(texts, verify)

    return map_texts(
        text, encode_batch, "ids array<int>, parity boolean", ENCODING_CHUNK_BYTES
    )


def decode(ids: Column | str, model: bytes, threads: int = 2) -> Column:
    """Decode token ids to the normalised original text. A null array decodes to an empty string.

    Control tokens, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    ship_library_to_executors(SparkSession.active())

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_codec(model, threads).decode, batches)

    return F.arrow_udf(decode_batches, "string")(ids)


def encode_and_check(text: Column | str, model: bytes, threads: int = 2) -> Column:
    """Like :func:`encode`, but add ``round_trips``: whether decoding restores the exact input."""

    def encode_and_check_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model, threads)
        ids, parity = codec.encode(texts).flatten()
        return struct_array(
            ids=ids, parity=parity, round_trips=pc.equal(codec.decode(ids), texts)
        )

    schema = "ids array<int>, parity boolean, round_trips boolean"
    return map_texts(text, encode_and_check_batch, schema, ENCODING_CHUNK_BYTES)


class Codec:
    """Encodes and decodes Arrow arrays of texts."""

    def __init__(self, content: bytes):
        self._content = content
        self._model = PieceModel(content)
        self._backend = _build_tokenizer(self._model)
        piece_types = [piece.type for piece in self._model.proto.pieces]
        self._spoken = np.flatnonzero(
            ~np.isin(piece_types, [PieceType.CONTROL, PieceType.UNUSED])
        )

    def encode(self, texts: pa.Array, verify: bool = True) -> pa.StructArray:
        """Encode non-null texts into structs of ``ids`` and ``parity``."""
        normalised = self._model.normalise(texts)
        segments = self._model.segment(normalised)
        ids = [pa.array([], TOKEN_IDS_TYPE)]
        mismatches = np.zeros(len(segments.distinct), np.int32)
        for start in range(0, len(mismatches), SEGMENTS_PER_CALL):
            batch_slice = slice(start, start + SEGMENTS_PER_CALL)
            batch = segments.distinct[batch_slice].to_pylist()
            actual_ids = [
                encoding.ids for encoding in self._backend.encode_batch_fast(batch)
            ]
            ids.append(pa.array(actual_ids, TOKEN_IDS_TYPE))
            if verify:
                expected_ids = self._segment_checker.encode(batch, num_threads=1)
                mismatches[batch_slice] = [
                    a != b for a, b in zip(actual_ids, expected_ids)
                ]
        ids = pa.concat_arrays(ids)
        token_counts = segments.totals(pc.list_value_length(ids).to_numpy())
        parity = pa.nulls(len(texts), pa.bool_())
        if verify:
            parity = (segments.totals(mismatches) == 0) & self._normalised_alike(
                texts, normalised
            )
        flat_ids = ids.take(segments.places).flatten()
        return struct_array(ids=list_array(token_counts, flat_ids), parity=parity)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        spec = self._model.proto.normalizer_spec
        prefix = " " if spec.add_dummy_prefix or spec.remove_extra_whitespaces else ""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = [pa.array([], pa.string())]
        for chunk in chunk_slices(counts, CHUNK_BYTES):
            flat_ids = ids[chunk].flatten().fill_null(-1).to_numpy()
            # Map undecodable ids to an out-of-vocabulary id, which the backend skips.
            flat_ids = np.where(
                np.isin(flat_ids, self._spoken), flat_ids, len(self._model.proto.pieces)
            )
            id_lists = [
                part.tolist()
                for part in np.split(flat_ids, np.cumsum(counts[chunk])[:-1])
            ]
            decoded = self._backend.decode_batch(id_lists, skip_special_tokens=False)
            texts.append(pa.array([text.removeprefix(prefix) for text in decoded]))
        return pa.concat_arrays(texts)

    def _normalised_alike(self, texts: pa.Array, normalised: pa.Array) -> np.ndarray:
        escaped = (self._text_checker.normalize(text.as_py()) for text in texts)
        expected = (text.replace(SPACE_MARKER, " ") for text in escaped)
        return np.array([a.as_py() == b for a, b in zip(normalised, expected)])

    @cached_property
    def _text_checker(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _segment_checker(self) -> SentencePieceProcessor:
        """Reference processor with normalisation disabled, as segments are already normalised."""
        proto = ModelProto.FromString(self._content)
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=proto.SerializeToString())


@lru_cache(maxsize=2)
def _get_codec(content: bytes, threads: int) -> Codec:
    # The backend would otherwise start one thread per machine core in every worker.
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    return Codec(content)


def _build_tokenizer(model: PieceModel) -> Tokenizer:
    pieces = model.proto.pieces
    # The backend never sees a space, so a leading space stops reserved tokens from matching text.
    reserved = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
    tokens = [
        f" {piece.piece}" if piece.type in reserved else piece.piece for piece in pieces
    ]
    unk_id = next(
        index for index, piece in enumerate(pieces) if piece.type == PieceType.UNKNOWN
    )
    if model.is_unigram:
        vocab = [(token, piece.score) for token, piece in zip(tokens, pieces)]
        subword_model = models.Unigram(vocab, unk_id, model.byte_fallback)
    else:
        subword_model = models.BPE(
            dict(zip(tokens, itertools.count())),
            _merges(model),
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
            cache_capacity=0,
        )
    tokenizer = Tokenizer(subword_model)
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
    tokenizer.add_tokens(
        [AddedToken(p.piece) for p in pieces if p.type == PieceType.USER_DEFINED]
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(tokens[unk_id], model.proto.trainer_spec.unk_surface),
            decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
        ]
    )
    return tokenizer


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Return every pair of pieces that merges into another piece, highest merged score first."""
    scores = {
        p.piece: p.score for p in model.proto.pieces if p.type == PieceType.NORMAL
    }
    return [
        (piece[:split], piece[split:])
        for piece in sorted(scores, key=scores.get, reverse=True)
        for split in range(1, len(piece))
        if piece[:split] in scores and piece[split:] in scores
    ]
