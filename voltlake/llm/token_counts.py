"""Count tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary match in a text. Dynamic programming then tracks
only a score and a count per position, so no backtracking is needed.
"""

import itertools
import math
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from voltlake.llm.batches import (
    chunk_slices,
    map_texts,
    parent_indices,
    concat_ranges,
    struct_array,
)
from voltlake.llm.pieces import SPACE_MARKER, PieceType, PieceModel

# Words are deduplicated within a chunk, so larger chunks save more work.
COUNTING_CHUNK_BYTES = 16 * 1024 * 1024
LATTICE_BYTES = 256 * 1024
# Counting is vectorized across segments, one step per character, which is slow for rare long ones.
LONG_SEGMENT_BYTES = 128
# An unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 2**18
# Piece id 0 marks the start of a text; ids 1 to 4 are unknown characters of that many bytes.
LAST_UNKNOWN = 4


def count_tokens(text: Column | str, model: bytes) -> Column:
    """Return a struct of ``n_tokens``, ``viterbi_tokens`` and ``viterbi_score`` for the whole text.

    The last two describe the segmentation with the highest total score. Ties are broken by the
    longest final piece, as in the tokenizers themselves. Sums are exact, as in the ``tokenizers``
    library; ``sentencepiece`` rounds them to single precision.

    ``n_tokens`` is the number of tokens the model's tokenizer produces. For a unigram model that is
    the Viterbi count. A byte-pair encoding (BPE) model doesn't maximize a sum, so its count is
    derived from the same matches using its merge rule.

    An unknown character counts as one token per byte, or as one token per run without byte
    fallback. A user-defined symbol is always one token. Null and empty texts count as 0. The result
    depends only on the text, not on ids, duplicate rows or other columns.
    """
    fields = "n_tokens long, viterbi_tokens long, viterbi_score double"
    return map_texts(
        text,
        lambda texts: _get_token_counter(model).count(texts),
        fields,
        COUNTING_CHUNK_BYTES,
    )


class Lattice(NamedTuple):
    """Vocabulary matches for a batch of texts. Nodes are character boundaries, including both ends."""

    nodes: int
    last_nodes: np.ndarray
    # Start nodes, end nodes and piece ids. Each step groups matches with the same length and end
    # offset in their texts; steps are sorted by end offset ascending, then by length descending.
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class TokenCounter:
    """Counts tokens in Arrow string arrays."""

    def __init__(self, content: bytes):
        self._model = PieceModel(content)
        scores = self._model.scores()
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Normalized text never contains the marker, so it is a safe placeholder for user-defined symbols.
        scores[SPACE_MARKER] = 0.0
        symbols = sorted(
            self._model.scores(PieceType.USER_DEFINED), key=len, reverse=True
        )
        self._symbols = (
            re.compile("|".join(map(re.escape, symbols))) if symbols else None
        )

        self._pieces = ["", *[SPACE_MARKER] * LAST_UNKNOWN, *scores]
        self._scores = np.array(
            [0.0, *[unknown_score] * LAST_UNKNOWN, *scores.values()]
        )
        self._lengths = np.array([len(piece) for piece in self._pieces])
        self._longest = int(self._lengths.max())
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(scores, LAST_UNKNOWN + 1):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._merge_scores = scores
        self._stay_apart = lru_cache(MAX_CACHED_PAIRS)(self._merges_back)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return the token counts and Viterbi score of each text. Texts must be non-null."""
        segments = self._model.segment(self._model.normalise(texts))
        n_tokens, viterbi_tokens = np.zeros((2, len(segments.distinct)), np.int64)
        scores = np.zeros(len(segments.distinct))
        sizes = pc.binary_length(segments.distinct).to_numpy()
        for row in np.flatnonzero(sizes > LONG_SEGMENT_BYTES):
            [text] = self._with_symbols_marked(segments.distinct.take([row]))
            n_tokens[row], viterbi_tokens[row], scores[row] = self._count_long(text)
        short_rows = np.flatnonzero(sizes <= LONG_SEGMENT_BYTES)
        for chunk in (
            short_rows[rows] for rows in chunk_slices(sizes[short_rows], LATTICE_BYTES)
        ):
            lattice = self._lattice(
                self._with_symbols_marked(segments.distinct.take(chunk))
            )
            viterbi_tokens[chunk], scores[chunk] = self._viterbi(lattice)
            n_tokens[chunk] = (
                viterbi_tokens[chunk]
                if self._model.is_unigram
                else self._merged(lattice)
            )
        return struct_array(
            n_tokens=segments.totals(n_tokens),
            viterbi_tokens=segments.totals(viterbi_tokens),
            viterbi_score=segments.totals(scores),
        )

    def _with_symbols_marked(self, segments: pa.Array) -> list[str]:
        texts = segments.to_pylist()
        return (
            [self._symbols.sub(SPACE_MARKER, text) for text in texts]
            if self._symbols
            else texts
        )

    def _count_long(self, text: str) -> tuple[int, int, float]:
        """Run Viterbi and BPE character by character, with a sliding window of the max piece length."""
        lengths = self._lengths.data
        scores = self._scores.data
        best_scores = deque([0.0], self._longest)
        viterbi_paths, bpe_paths = (deque([(0, 0)], self._longest) for _ in range(2))

        def extend_path(paths: deque, piece: int) -> None:
            count, last_piece = paths[-lengths[piece]]
            unknown_tokens = (
                piece
                if self._model.byte_fallback
                else not 0 < last_piece <= LAST_UNKNOWN
            )
            paths.append(
                (count + (unknown_tokens if piece <= LAST_UNKNOWN else 1), piece)
            )

        def is_compatible(piece: int) -> bool:
            return self._stay_apart(
                bpe_paths[-lengths[piece]][1] * len(self._pieces) + piece
            )

        for pieces in self._matches_by_letter(text):
            totals = [best_scores[-lengths[piece]] + scores[piece] for piece in pieces]
            best_scores.append(max(totals))
            extend_path(
                viterbi_paths, best_piece := pieces[totals.index(best_scores[-1])]
            )
            extend_path(
                bpe_paths,
                (
                    best_piece
                    if self._model.is_unigram
                    else next(filter(is_compatible, pieces))
                ),
            )
        return bpe_paths[-1][0], viterbi_paths[-1][0], best_scores[-1]

    def _matches_by_letter(self, text: str) -> Iterator[list[int]]:
        """Yield the ids of the pieces that end at each character, longest first."""
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for position, char in enumerate(text):
            pieces = []
            while match and match[0] == position:
                pieces.append(match[1])
                match = next(matches, None)
            yield (
                pieces if char in self._merge_scores else [*pieces, len(char.encode())]
            )

    def _lattice(self, texts: list[str]) -> Lattice:
        joined = "".join(texts)
        sizes = np.array([len(text) for text in texts])
        flat_matches = np.fromiter(
            itertools.chain.from_iterable(self._automaton.iter(joined)), np.int32
        )
        position, piece = flat_matches[::2], flat_matches[1::2]
        is_unknown = np.ones(len(joined), bool)
        is_unknown[position[self._lengths[piece] == 1]] = False
        unknown_positions = np.flatnonzero(is_unknown)
        byte_lengths = np.array(
            [len(joined[i].encode()) for i in unknown_positions], np.int32
        )
        position, piece = np.append(position, unknown_positions), np.append(
            piece, byte_lengths
        )

        end_offset = concat_ranges(np.ones_like(sizes), sizes)[position]
        length = self._lengths[piece]
        in_bounds = np.flatnonzero(length <= end_offset)
        step = (end_offset * self._longest - length)[in_bounds]
        step = step.astype(np.min_scalar_type(step.max()))
        order = step.argsort(kind="stable")
        split_points = np.flatnonzero(np.diff(step[order])) + 1
        matches = in_bounds[order]
        end = (np.arange(len(joined)) + parent_indices(sizes) + 1)[position[matches]]
        start = end - length[matches]
        columns = (
            np.split(values, split_points) for values in (start, end, piece[matches])
        )
        return Lattice(
            len(joined) + len(texts), np.cumsum(sizes + 1) - 1, list(zip(*columns))
        )

    def _viterbi(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each text's best path. Ties keep the longer match."""
        best_scores = np.zeros(lattice.nodes)
        counts, last_pieces = np.zeros((2, lattice.nodes), np.int64)
        for start, end, piece in lattice.steps:
            total = best_scores[start] + self._scores[piece]
            improved = np.flatnonzero(
                (last_pieces[end] == 0) | (total > best_scores[end])
            )
            best_scores[end[improved]] = total[improved]
            self._extend(
                counts, last_pieces, start[improved], end[improved], piece[improved]
            )
        return counts[lattice.last_nodes], best_scores[lattice.last_nodes]

    def _merged(self, lattice: Lattice) -> np.ndarray:
        """Count each text's BPE tokens along the only path whose adjacent pieces are all compatible."""
        counts, last_pieces = np.zeros((2, lattice.nodes), np.int64)
        for start, end, piece in lattice.steps:
            unresolved = np.flatnonzero(last_pieces[end] == 0)
            pairs = (
                last_pieces[start[unresolved]] * len(self._pieces) + piece[unresolved]
            )
            pairs = pa.array(pairs).dictionary_encode()
            is_compatible = np.fromiter(
                map(self._stay_apart, pairs.dictionary.to_numpy().tolist()), bool
            )
            accepted = unresolved[is_compatible[pairs.indices.to_numpy()]]
            self._extend(
                counts, last_pieces, start[accepted], end[accepted], piece[accepted]
            )
        return counts[lattice.last_nodes]

    def _extend(
        self, counts: np.ndarray, last_pieces: np.ndarray, *matches: np.ndarray
    ) -> None:
        """Extend paths with the matches, updating each end node's count and last piece in place."""
        start, end, piece = matches
        follows_unknown = (last_pieces[start] > 0) & (
            last_pieces[start] <= LAST_UNKNOWN
        )
        unknown_tokens = piece if self._model.byte_fallback else ~follows_unknown
        counts[end] = counts[start] + np.where(piece <= LAST_UNKNOWN, unknown_tokens, 1)
        last_pieces[end] = piece

    def _merges_back(self, pair_id: int) -> bool:
        """Check whether BPE (best merge first, leftmost on ties) re-encodes a pair as the same pieces."""
        left, right = (
            self._pieces[piece_id] for piece_id in divmod(pair_id, len(self._pieces))
        )
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self._merge_scores.get(a + b, -math.inf)
                for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


@lru_cache(maxsize=2)
def _get_token_counter(content: bytes) -> TokenCounter:
    return TokenCounter(content)
