"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections (Lv et al., 2007)."""

from dataclasses import dataclass, replace

import numpy as np

# Slot indices are clipped to this magnitude to avoid integer overflow.
MAX_SLOT = 2.0**60


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize random projections into slots; a bucket is one slot per projection."""

    # Shape (tables, hashes, dimensions), scaled by 1 / slot width.
    directions: np.ndarray
    # Shape (tables, hashes): slot offsets, and random coefficients that combine slots into a key.
    phases: np.ndarray
    multipliers: np.ndarray
    # Shape (tables,): keeps bucket keys distinct across tables.
    salts: np.ndarray

    @classmethod
    def random(
        cls, tables: int, hashes: int, dimensions: int, slot_width: float, seed: int
    ) -> "HashTables":
        """Create tables with Gaussian directions and uniform phases."""
        rng = np.random.default_rng(seed)
        odd_integers = rng.integers(-(2**63), 2**63, (tables, hashes + 1)) | 1
        directions = rng.standard_normal((tables, hashes, dimensions)) / slot_width
        return cls(
            directions,
            rng.random((tables, hashes)),
            odd_integers[:, 1:],
            odd_integers[:, 0],
        )

    def coarsened(self, hashes: int) -> "HashTables":
        """Return tables that use only the first ``hashes`` hash functions, giving larger buckets."""
        per_hash_fields = ("directions", "phases", "multipliers")
        return replace(
            self, **{name: getattr(self, name)[:, :hashes] for name in per_hash_fields}
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return up to ``num_probes`` bucket keys per vector and table, most promising first.

        A probe shifts some hashes to an adjacent slot. Its probability of finding a neighbour falls
        with the sum of squared distances to the boundaries it crosses. This cost is additive, so
        keeping the best ``num_probes`` after each hash yields exactly the best ones overall.
        """
        positions = self._positions(vectors)
        keys = self._keys(positions)[..., None]
        costs = np.zeros(keys.shape)
        for hash_index in range(positions.shape[2]):
            fraction = positions[:, :, hash_index, None] % 1
            step = self.multipliers[:, hash_index, None]
            keys = np.concatenate([keys, keys - step, keys + step], axis=2)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            best = costs.argsort(axis=2, kind="stable")[..., :num_probes]
            keys = np.take_along_axis(keys, best, 2)
            costs = np.take_along_axis(costs, best, 2)
        return keys

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projected = np.tensordot(vectors, self.directions, (1, 2)) + self.phases
        return np.nan_to_num(projected).clip(-MAX_SLOT, MAX_SLOT)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(
            axis=2
        ) + self.salts
