"""A byte-level CNN classifier: embeddings, multi-width convolutions, max pooling and softmax."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from voltlake.llm.batches import counts_to_offsets, parent_indices, concat_ranges
from voltlake.llm.training import Adam

EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Window stride in bytes. Windows overlap so that every filter is applied at every position.
STRIDE = 64
WINDOW_BYTES = STRIDE + MAX_FILTER_WIDTH - 1
# This byte never occurs in UTF-8.
PADDING = b"\xff"

BATCH_WINDOWS = 128
TRAINING_STEPS = 400
LEARNING_RATE = 0.02


class Tape(NamedTuple):
    """Texts packed into one byte buffer, each followed by a full window of padding."""

    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tape":
        """Pack the texts, adding spaces so the first and last words have normal word boundaries."""
        encoded_texts = [f" {text} ".encode() for text in texts]
        lengths = np.array([len(encoded) for encoded in encoded_texts], np.int64)
        buffer = np.frombuffer(
            (PADDING * WINDOW_BYTES).join([*encoded_texts, b""]), np.uint8
        )
        return cls(buffer, counts_to_offsets(lengths + WINDOW_BYTES)[:-1], lengths)

    def windows(self, text_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte windows at the given texts and offsets, shaped (position, window)."""
        return self.octets[
            np.arange(WINDOW_BYTES)[:, None] + self.starts[text_idx] + offsets
        ]


@dataclass(frozen=True)
class ByteNetwork:
    """CNN weights. All filters share one matrix, in which narrower filters are zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        """Create a network with randomly initialised weights."""
        mask = _filter_mask()
        weights = (
            rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @classmethod
    def fit(
        cls, texts: Tape, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0
    ) -> "ByteNetwork":
        """Train on windows sampled randomly from the texts. Labels are zero-based class indices."""
        rng = np.random.default_rng(seed)
        network = cls.random(labels.max() + 1, rng)
        optimiser = Adam(list(vars(network).values()))
        for step in range(steps):
            text_idx = rng.integers(len(labels), size=BATCH_WINDOWS)
            windows = texts.windows(text_idx, rng.integers(texts.lengths[text_idx]))
            learning_rate = LEARNING_RATE * (1 - step / steps)
            optimiser.descend(
                network.gradients(windows, labels[text_idx]), learning_rate
            )
        return network

    def classify(self, texts: Tape) -> np.ndarray:
        """Return class probabilities per text from the byte-weighted mean of its window logits."""
        counts = -(-texts.lengths // STRIDE)
        text_idx = parent_indices(counts)
        offsets = concat_ranges(np.zeros_like(counts), counts) * STRIDE
        batches = (
            slice(i, i + BATCH_WINDOWS) for i in range(0, len(text_idx), BATCH_WINDOWS)
        )
        logits = np.vstack(
            [self.logits(texts.windows(text_idx[b], offsets[b])) for b in batches]
        )
        weights = (
            np.minimum(texts.lengths[text_idx] - offsets, STRIDE)
            / texts.lengths[text_idx]
        )
        return softmax(
            np.add.reduceat(logits * weights[:, None], counts_to_offsets(counts)[:-1])
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each window."""
        _, feature_maps = self._convolve(windows)
        return self._pool(feature_maps) @ self.class_weights + self.class_biases

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        patches, feature_maps = self._convolve(windows)
        pooled = self._pool(feature_maps)
        grad_logits = softmax(pooled @ self.class_weights + self.class_biases)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.class_weights.T * (pooled > 0)

        grad_maps = np.zeros_like(feature_maps)
        np.put_along_axis(
            grad_maps, feature_maps.argmax(axis=0)[None], grad_pooled[None], axis=0
        )
        grad_maps = grad_maps.reshape(len(patches), -1)
        grad_patches = (grad_maps @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        byte_ids = (
            sliding_window_view(windows, MAX_FILTER_WIDTH, axis=0)
            .astype(np.intp)
            .ravel()
        )
        return [
            np.column_stack(
                [np.bincount(byte_ids, column, 256) for column in grad_patches.T]
            ),
            patches.T @ grad_maps * _filter_mask(),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches, and feature maps shaped (position, window, filter)."""
        byte_ids = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=0)
        patches = self.embeddings.take(byte_ids, axis=0).reshape(-1, len(self.filters))
        return patches, (patches @ self.filters).reshape(STRIDE, windows.shape[1], -1)

    def _pool(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_biases, 0)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Return a mask of the filter matrix entries that lie within their filter's width."""
    position = np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_SIZE)
    return position[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
