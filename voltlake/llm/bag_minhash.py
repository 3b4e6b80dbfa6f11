"""BagMinHash (Ertl, 2018): signatures whose collision probability is weighted Jaccard similarity.

Weights are discretised into levels 1, 2, 3 and so on, which is exact for counts. Each (element,
level) pair has a Poisson process of rate 1, whose points are assigned to random signature
components. Each component stores the minimum point over all levels up to the elements' weights.

Levels are never enumerated. One process represents a range of levels and is bisected only while
its first point can still update the signature. Random values are derived by hashing the element
and range, so the points are consistent across bags.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from voltlake.llm.batches import counts_to_offsets, parent_indices, concat_ranges
from voltlake.llm.words import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    TokenizedTexts,
    is_not_space,
    mix,
)

# Sets the initial sampling limit so that about 95% of signatures are filled in the first pass.
LIMIT_MARGIN = 3.0


class Bags(NamedTuple):
    """A batch of non-empty multisets, as flat arrays of elements (sorted per bag) and weights."""

    elements: np.ndarray
    weights: np.ndarray
    # Number of distinct elements per bag.
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[str], width: int) -> "Bags":
        """Build a bag of lowercase ``width``-word shingles per text; shorter texts yield one."""
        words = TokenizedTexts(texts, is_not_space)
        starts = counts_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            hashes = mix(hashes + padded[shift : shift + starts[-1]])
        counts = np.diff(starts) - width + 1
        shingles = hashes[concat_ranges(starts[:-1], counts)]
        offsets = counts_to_offsets(counts)
        for start, stop in zip(offsets, offsets[1:]):
            shingles[start:stop].sort()
        is_boundary = np.append(shingles != np.roll(shingles, 1), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(
            shingles[bounds[:-1]],
            np.diff(bounds),
            np.diff(bounds.searchsorted(offsets)),
        )

    @property
    def total_weights(self) -> np.ndarray:
        """The sum of each bag's weights."""
        return np.diff(counts_to_offsets(self.weights)[counts_to_offsets(self.sizes)])

    def occurrences(self) -> np.ndarray:
        """Hash each element occurrence, so that set overlap equals the bags' multiset overlap."""
        ordinals = concat_ranges(np.zeros_like(self.weights), self.weights).astype(
            np.uint64
        )
        return (np.repeat(self.elements, self.weights) + ordinals * GOLDEN_GAMMA).view(
            np.int64
        )


class _Processes(NamedTuple):
    """Poisson processes over the level ranges ``(low, high]``, with their first points."""

    entry: np.ndarray
    low: np.ndarray
    high: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a signature of length ``size`` per bag. Sampling limits only affect performance."""
    signatures = np.full((len(bags.sizes), size), np.inf)
    bag = parent_indices(bags.sizes)
    limits = size * (np.log(size) + LIMIT_MARGIN) / bags.total_weights
    while limits.any():
        leaves = _split_to_levels(bags, limits[bag])
        _update_signatures(
            signatures,
            bag[leaves.entry],
            _derive_seeds(bags, *leaves[:3]),
            leaves.point,
            limits,
        )
        limits = np.where(np.isinf(signatures).any(axis=1), 2 * limits, 0.0)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to a key. Casting to float32 masks CPU differences in ``log`` rounding."""
    bits = signatures.astype(np.float32).view(np.uint32).astype(np.uint64)
    component_hashes = mix(
        bits + np.arange(bits.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return component_hashes.reshape(len(bits), num_bands, -1).sum(axis=2).view(np.int64)


def _split_to_levels(bags: Bags, limits: np.ndarray) -> _Processes:
    """Return the single-level processes whose first point is within their entry's limit.

    Top-level ranges end at 1, 2, 4, 8 and so on, since most weights are small. On each split, a
    randomly chosen child inherits the parent's point and its sibling samples a later one.
    """
    heights = np.where(limits > 0, np.frexp(bags.weights - 1)[1] + 1, 0)
    high = 1 << concat_ranges(np.zeros_like(heights), heights)
    pending = _start_processes(bags, parent_indices(heights), high // 2, high, 0.0)
    leaves = []
    while len(pending.entry):
        entry, low, high, point = pending
        is_active = (point <= limits[entry]) & (low < bags.weights[entry])
        leaves.append(pending.where(is_active & (high - low == 1)))
        entry, low, high, point = pending.where(is_active & (high - low > 1))
        half = (high - low) // 2
        shift = half * (_derive_seeds(bags, entry, low, high).view(np.int64) & 1)
        children = _Processes(entry, low + shift, low + shift + half, point)
        siblings = _start_processes(
            bags, entry, high - shift - half, high - shift, point
        )
        pending = _Processes(*map(np.concatenate, zip(children, siblings)))
    return _Processes(*map(np.concatenate, zip(*leaves)))


def _start_processes(
    bags: Bags,
    entry: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    after: np.ndarray | float,
) -> _Processes:
    waiting_time = _exponential_from_bits(_derive_seeds(bags, entry, low, high)) / (
        high - low
    )
    return _Processes(entry, low, high, after + waiting_time)


def _update_signatures(
    signatures: np.ndarray,
    bag: np.ndarray,
    seed: np.ndarray,
    point: np.ndarray,
    limits: np.ndarray,
) -> None:
    """Update signature minima in place from points within the limit, doubling draws each round."""
    size, count = signatures.shape[1], 1
    while len(bag):
        draws = mix(
            np.arange(count, 2 * count, dtype=np.uint64)[:, None] * GOLDEN_GAMMA + seed
        )
        points = np.vstack([point, _exponential_from_bits(draws)]).cumsum(axis=0)
        within_limit = points <= limits[bag]
        slots = bag * size + ((draws.view(np.int64) & 0xFFFFFF) * size >> 24)
        candidates = np.where(within_limit, points, np.inf)[:-1]
        np.minimum.at(signatures.reshape(-1), slots.ravel(), candidates.ravel())
        active = np.flatnonzero(within_limit[-1])
        bag = bag[active]
        seed = seed[active]
        point = points[-1, active]
        count = 2 * count


def _derive_seeds(
    bags: Bags, entry: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Hash each element and range midpoint to a seed. Midpoints are unique in the hierarchy."""
    return mix(
        bags.elements[entry] + (low + high).astype(np.uint64) * MIX_MULTIPLIERS[0]
    )


def _exponential_from_bits(bits: np.ndarray) -> np.ndarray:
    """Sample a standard exponential from the upper 40 bits, reserving the rest for other draws."""
    return -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40)
