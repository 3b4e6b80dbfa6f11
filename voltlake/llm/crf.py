"""A binary linear-chain conditional random field (CRF) over hashed token features.

Tokens from many texts are concatenated into one sequence, with transitions reset at each text's
start. Forward and backward messages are prefix products of 2x2 matrices, computed by a recursive
scan that stays vectorised regardless of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from voltlake.llm.batches import counts_to_offsets
from voltlake.llm.training import Adam

FEATURE_BITS = 18
# Clip scores to this magnitude so that products of potentials don't underflow.
MAX_SCORE = 30.0
EPOCHS, LEAST_STEPS = 2, 100
LEARNING_RATE = 0.15
# A Gaussian prior keeps untagged words' weights near 0, so unseen words also stay untagged.
PRIOR_VARIANCE = 10.0
# Transition matrix rows: untagged token (0), tagged token (1) and start of text (2).
START_STATE = 2


class TokenSequences(NamedTuple):
    """Hashed token features for a batch of texts."""

    # Feature indices below ``2 ** FEATURE_BITS``, shaped (feature type, token).
    features: np.ndarray
    # Number of tokens per text.
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first token of each non-empty text."""
        return counts_to_offsets(self.counts)[:-1][self.counts > 0]


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores tag sequences by summing tagged tokens' feature weights and transitions."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[TokenSequences, np.ndarray]], seed: int = 0
    ) -> "ChainModel":
        """Train on one boolean tag per token. With no positive examples, the model tags nothing."""
        initial_transitions = np.tile([0.0, -6.0], (3, 1))
        model = cls(np.zeros(2**FEATURE_BITS, np.float32), initial_transitions)
        batches = [batch for batch in batches if len(batch[1])]
        if not any(tags.any() for _, tags in batches):
            return model
        optimiser = Adam([model.weights, model.transitions])
        steps = max(LEAST_STEPS, EPOCHS * len(batches))
        order = np.resize(np.random.default_rng(seed).permutation(len(batches)), steps)
        for step, batch_idx in enumerate(order):
            grad_weights, grad_transitions = model.gradients(*batches[batch_idx])
            grad_weights += model.weights / (PRIOR_VARIANCE * len(batches))
            optimiser.descend(
                [grad_weights, grad_transitions], LEARNING_RATE * (1 - step / steps)
            )
        return model

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        _, forward, backward = self._messages(sequences)
        return _normalise(forward * backward)[1]

    def gradients(
        self, sequences: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log loss gradients as expected minus observed feature and transition counts."""
        potentials, forward, backward = self._messages(sequences)
        grad_pairs = _normalise(
            np.roll(forward, 1, axis=1)[:, None] * potentials * backward[None]
        )
        tags = tags.astype(np.intp)
        grad_pairs[np.roll(tags, 1), tags, np.arange(len(tags))] -= 1
        grad_scores = grad_pairs[:, 1].sum(axis=0)
        grad_weights = np.bincount(
            sequences.features.ravel(),
            np.tile(grad_scores, len(sequences.features)),
            len(self.weights),
        )
        grad_starts = grad_pairs[:, :, sequences.firsts].sum(axis=2)
        grad_transitions = np.vstack(
            [grad_pairs.sum(axis=2) - grad_starts, grad_starts.sum(axis=0)]
        )
        return grad_weights.astype(self.weights.dtype), grad_transitions

    def _messages(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return potentials (previous tag, tag, token) and forward/backward arrays (tag, token)."""
        scores = self.weights[sequences.features].sum(axis=0, dtype=np.float64)
        potentials = np.repeat(
            np.exp(self.transitions[:START_STATE])[..., None], len(scores), axis=2
        )
        potentials[:, :, sequences.firsts] = np.exp(self.transitions[START_STATE])[
            :, None
        ]
        potentials[:, 1] *= np.exp(scores.clip(-MAX_SCORE, MAX_SCORE))
        backward = np.ones((2, len(scores)))
        backward[:, :-1] = _forward_scan(potentials[:, :, :0:-1].swapaxes(0, 1))[
            :, ::-1
        ]
        return potentials, _forward_scan(potentials), backward


def _forward_scan(matrices: np.ndarray) -> np.ndarray:
    """Multiply the row vector (1, 1) by each matrix prefix product, up to a scale factor."""
    length = matrices.shape[2]
    vectors = np.empty((2, length))
    vectors[:, :1] = matrices[:, :, :1].sum(axis=0)
    if length > 1:
        left = matrices[:, :, : length - 1 : 2]
        right = matrices[:, :, 1::2]
        pair_products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        vectors[:, 1::2] = _forward_scan(_normalise(pair_products))
        prefixes = vectors[:, 1 : length - 1 : 2]
        factors = matrices[:, :, 2::2]
        vectors[:, 2::2] = _normalise(
            prefixes[0] * factors[0] + prefixes[1] * factors[1]
        )
    return vectors


def _normalise(values: np.ndarray) -> np.ndarray:
    """Normalise the values to sum to 1 per token. The last axis indexes tokens."""
    return values / values.sum(axis=tuple(range(values.ndim - 1)))
