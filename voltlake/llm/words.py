"""Vectorized word tokenization and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

from voltlake.llm.batches import counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Higher code points are ideographs or unassigned; they have no case and are treated as letters.
CASED_PLANES_END = 0x20000


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def is_not_space(character: str) -> bool:
    """Return whether the character is part of a word when tokenizing on whitespace."""
    return not character.isspace()


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a Unicode letter, number or combining mark."""
    return unicodedata.category(character)[0] in "LMN"


class TokenizedTexts:
    """Lowercased word tokens for a batch of texts, stored in order as flat arrays.

    ``counts`` holds the number of tokens per text. ``starts`` and ``lengths`` give each token's
    span within its own text, in code points.
    """

    def __init__(self, texts: Sequence[str], in_word: Callable[[str], bool]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = _build_code_point_table(in_word)[code_points]
        token_mask = symbols != 0
        boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1])
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.counts = np.diff(np.searchsorted(boundaries[::2], text_starts))
        self.starts = boundaries[::2] - np.repeat(text_starts[:-1], self.counts)
        self.lengths = boundaries[1::2] - boundaries[::2]

        # Hash each character with its position in the token so the summed hash is order-sensitive.
        self._firsts = counts_to_offsets(self.lengths)[:-1]
        token_chars = symbols[token_mask]
        positions = np.arange(len(token_chars)) - np.repeat(self._firsts, self.lengths)
        self._sums = np.zeros(len(token_chars) + 1, np.uint64)
        np.cumsum(
            mix((positions << 32 | token_chars).view(np.uint64)), out=self._sums[1:]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return self._sums[self._firsts + self.lengths] - self._sums[self._firsts]

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash each token's first ``prefix_length`` characters, or the whole token if shorter."""
        ends = self._firsts + np.minimum(self.lengths, prefix_length)
        return self._sums[ends] - self._sums[self._firsts]


@cache
def _build_code_point_table(in_word: Callable[[str], bool]) -> np.ndarray:
    """Map each code point to 0 if it is a delimiter, otherwise to its lowercase code point + 1."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    characters = map(chr, range(CASED_PLANES_END))
    table[:CASED_PLANES_END] = [
        ord(c.lower()[0]) + 1 if in_word(c) else 0 for c in characters
    ]
    return table
