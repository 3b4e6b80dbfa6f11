"""SentencePiece model loading, vocabulary access, text normalisation and pre-tokenisation."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.normalizers import Precompiled

from voltlake.llm.batches import counts_to_offsets

# Represents a space in SentencePiece pieces.
SPACE_MARKER = "▁"
PieceType = ModelProto.SentencePiece


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a model file as bytes from any file system that Spark supports."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class Segments(NamedTuple):
    """Dictionary-encoded text segments, each of which can be tokenised independently of context."""

    distinct: pa.Array
    # Index into ``distinct`` for each segment of each text, in order.
    places: np.ndarray
    # Start offset of each text in ``places``, followed by the end offset of the last text.
    borders: np.ndarray

    def totals(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's segments, given one value per distinct segment."""
        totals = np.zeros(len(self.borders) - 1, segment_values.dtype)
        is_nonempty = np.diff(self.borders) > 0
        totals[is_nonempty] = np.add.reduceat(
            segment_values[self.places], self.borders[:-1][is_nonempty]
        )
        return totals


class PieceModel:
    """A parsed SentencePiece unigram or BPE model."""

    def __init__(self, model_bytes: bytes):
        self.proto = ModelProto.FromString(model_bytes)
        self.is_unigram = self.proto.trainer_spec.model_type == TrainerSpec.UNIGRAM
        self.byte_fallback = self.proto.trainer_spec.byte_fallback
        if (
            not self.is_unigram
            and self.proto.trainer_spec.model_type != TrainerSpec.BPE
        ):
            raise ValueError("Only unigram and byte-pair models are supported.")
        is_suffixed = self.proto.trainer_spec.treat_whitespace_as_suffix
        if is_suffixed or not self.proto.normalizer_spec.escape_whitespaces:
            raise ValueError(
                "Only models that mark the space before a word are supported."
            )

    def scores(self, piece_type: int = PieceType.NORMAL) -> dict[str, float]:
        """Map each piece of the given type to its score, replacing space markers with spaces."""
        pieces = (piece for piece in self.proto.pieces if piece.type == piece_type)
        return {piece.piece.replace(SPACE_MARKER, " "): piece.score for piece in pieces}

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's character map and whitespace rules, and replace markers with spaces."""
        spec = self.proto.normalizer_spec
        if spec.precompiled_charsmap:
            texts = pa.array(
                map(self._character_map.normalize_str, texts.to_pylist()), pa.string()
            )
        if spec.remove_extra_whitespaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
            texts = pc.utf8_rtrim(texts, f" {SPACE_MARKER}")
        if spec.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def segment(self, normalised: pa.Array) -> Segments:
        """Split texts at boundaries that no piece can span, typically between words.

        Segments repeat frequently, and each distinct segment only needs to be tokenised once.
        """
        text_offsets = counts_to_offsets(pc.binary_length(normalised).to_numpy())
        buffer = pa.py_buffer(b"".join(normalised.cast(pa.binary()).to_pylist()))
        byte_values = np.frombuffer(buffer, np.uint8)
        is_boundary = np.ones(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._separable[byte_values[:-1], byte_values[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), buffer
        )
        encoded = segments.dictionary_encode()
        return Segments(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets.searchsorted(text_offsets),
        )

    @cached_property
    def _character_map(self) -> Precompiled:
        return Precompiled(self.proto.normalizer_spec.precompiled_charsmap)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of the byte pairs that always have a token boundary between them."""
        pieces = [
            text.encode()
            for text in self.scores() | self.scores(PieceType.USER_DEFINED)
        ]
        separable = np.ones((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        separable[:, 0x80:0xC0] = False
        for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            separable[left, right] = False
        if not self.byte_fallback:
            # Consecutive unknown characters are merged into a single token.
            unknown = np.setdiff1d(
                range(256), [piece[0] for piece in pieces if len(piece) == 1]
            )
            separable[np.ix_(unknown, unknown)] = False
        return separable
