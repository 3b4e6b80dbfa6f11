"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The CRF is trained on token labels. When only document labels are available, token labels are
inferred from the words and stems that best explain which documents are toxic. Logistic regression
then maps a document's highest marginals to its score.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.batches import (
    CHUNK_BYTES,
    chunk_slices,
    list_array,
    map_texts,
    counts_to_offsets,
    parent_indices,
    struct_array,
)
from voltlake.llm.crf import FEATURE_BITS, ChainModel, TokenSequences
from voltlake.llm.training import draw_balanced_sample, fit_on_executor
from voltlake.llm.words import GOLDEN_GAMMA, TokenizedTexts, is_alphanumeric

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_BYTES = 16 * 1024 * 1024
TRAINING_CHUNK_CHARACTERS = CHUNK_BYTES // 2
STEM_LENGTHS = (4, 5, 6, 7)

# A cue is a word or stem seen in multiple toxic texts, with at least this per-occurrence precision.
CUE_PRECISION = 0.6
# Pseudo-count of non-toxic occurrences added to each cue, which downweights rare cues.
CUE_SMOOTHING = 2.0
# Maximum number of occurrences of a cue counted per text.
CUE_MENTIONS = 4
CUE_ROUNDS = 10
# A token is labelled toxic if its cues alone make a text toxic with at least this probability.
TOXIC_STRENGTH = 0.1

# Number of highest marginals used as features for the document score.
NUM_TOP_MARGINALS = 3
SCORE_RIDGE, SCORE_STEPS = 0.1, 25
SCORE_FOLDS = 3

# The start and end offsets of a text's toxic spans, in code points.
Spans = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger, plus the logistic regression intercept and weights for the document score."""

    tagger: ChainModel
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        is_toxic: Sequence[bool],
        spans: Sequence[Spans | None] = (),
    ) -> "ToxicityModel":
        """Fit the model on labelled texts and, where available, their annotated toxic spans.

        A tagger is overconfident on its own training data, so the document score is fitted on
        out-of-fold marginals.
        """
        examples = list(
            map(_Example, texts, map(bool, is_toxic), spans or itertools.repeat(None))
        )
        top_marginals = np.zeros((len(examples), NUM_TOP_MARGINALS))
        for fold in range(SCORE_FOLDS):
            tagger = _fit_tagger(
                [e for i, e in enumerate(examples) if i % SCORE_FOLDS != fold]
            )
            for rows, words in _iter_batches(examples[fold::SCORE_FOLDS]):
                marginals = tagger.marginals(_build_chains(words))
                top_marginals[fold::SCORE_FOLDS][rows] = _top_marginals(
                    marginals, words.counts
                )
        return cls(
            _fit_tagger(examples),
            _fit_logistic(top_marginals, np.array(is_toxic, bool)),
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``spans`` of each text. Texts must be non-null."""
        words = TokenizedTexts(texts.to_pylist(), is_alphanumeric)
        marginals = self.tagger.marginals(_build_chains(words))
        logits = (
            self.coefficients[0]
            + _top_marginals(marginals, words.counts) @ self.coefficients[1:]
        )
        return struct_array(
            score=_sigmoid(logits), spans=_extract_spans(words, marginals)
        )


def fit_toxicity(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    spans_column: str | None = None,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_documents`` texts and ``max_bytes``, half per class.

    A nonzero label means toxic. Rows missing a label or text are dropped, and duplicates count
    once. Without toxic examples, the model scores every text below 0.5 and finds no spans.

    ``spans_column`` holds annotated spans as structs with a ``start`` and an ``end``, like those
    returned by :func:`assess_toxicity`. Spans with a null boundary are ignored. Token labels are
    inferred for texts whose spans are null, or for all texts if this column is omitted.
    """
    examples_df = labelled_df.withColumn(
        label_column, F.col(label_column).cast("boolean")
    )
    if spans_column is not None:
        valid_spans = F.filter(spans_column, lambda span: span["start"] < span["end"])
        span_bounds = F.transform(
            valid_spans, lambda span: F.array(span["start"], span["end"])
        )
        examples_df = examples_df.withColumn(spans_column, span_bounds)
    sample_df = draw_balanced_sample(
        examples_df, text_column, label_column, max_documents, max_bytes, spans_column
    )
    return fit_on_executor(sample_df, ToxicityModel.fit)


def assess_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the whole text's ``score``, from 0 to 1, and its toxic ``spans``.

    A span is a run of words that are each more likely toxic than not. It has zero-based ``start``
    and exclusive ``end`` offsets in code points, and the highest ``probability`` among its words.
    Null texts and texts without words get no spans and the score of a text with no sign of
    toxicity. The result depends only on the text, not on ids, duplicate rows or other columns.
    """
    fields = (
        "score double, spans array<struct<start: long, end: long, probability: double>>"
    )
    return map_texts(text, model.assess, fields)


class _Example(NamedTuple):
    text: str
    is_toxic: bool
    spans: Spans | None


def _iter_batches(
    examples: Sequence[_Example],
) -> Iterator[tuple[slice, TokenizedTexts]]:
    texts = [example.text for example in examples]
    for rows in chunk_slices(
        np.array([len(text) for text in texts]), TRAINING_CHUNK_CHARACTERS
    ):
        yield rows, TokenizedTexts(texts[rows], is_alphanumeric)


def _fit_tagger(examples: Sequence[_Example]) -> ChainModel:
    cues = (
        _CueModel(examples)
        if any(example.spans is None for example in examples)
        else None
    )
    batches = [
        (_build_chains(words), _label_words(words, examples[rows], cues))
        for rows, words in _iter_batches(examples)
    ]
    return ChainModel.fit(batches)


class _CueModel:
    """Words and stems, each with the probability that it makes a text toxic by itself.

    The probabilities come from a noisy-OR model fitted by expectation maximization. A word that
    only co-occurs with toxic words is explained away, so its probability decays towards zero.
    """

    def __init__(self, examples: Sequence[_Example]):
        toxic_examples = [example for example in examples if example.is_toxic]
        self._forms = _find_repeated_forms(
            _concat_arrays(list(_iter_form_occurrences(toxic_examples, 1)))
        )
        counts = np.zeros((2, len(self._forms) + 1))
        for example, forms in zip(
            examples, _iter_form_occurrences(examples, CUE_MENTIONS)
        ):
            np.add.at(counts[int(example.is_toxic)], self._places(forms), 1)
        toxic_counts = counts[1, :-1]
        total_counts = counts.sum(axis=0)[:-1]
        is_precise = toxic_counts >= CUE_PRECISION * total_counts
        self._forms = self._forms[is_precise]
        smoothed_counts = total_counts[is_precise] + CUE_SMOOTHING

        indices_by_text = map(
            self._places, _iter_form_occurrences(toxic_examples, CUE_MENTIONS)
        )
        matches = [indices[indices >= 0] for indices in indices_by_text]
        cue_ids = _concat_arrays(matches).astype(np.intp)
        text_ids = parent_indices([len(indices) for indices in matches])
        strength = np.full(len(self._forms), 0.01)
        for _ in range(CUE_ROUNDS):
            toxic_probs = -np.expm1(np.bincount(text_ids, np.log1p(-strength[cue_ids])))
            strength *= (
                np.bincount(cue_ids, 1 / toxic_probs[text_ids], len(strength))
                / smoothed_counts
            )
        self._harmless = np.append(1 - strength, 1.0)

    def tags(self, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean mask of the toxic words."""
        return (
            1 - self._harmless[self._places(_forms(words))].prod(axis=0)
            >= TOXIC_STRENGTH
        )

    def _places(self, forms: np.ndarray) -> np.ndarray:
        """Return the cue index of each form, or -1 if it is not a cue."""
        indices = np.searchsorted(self._forms, forms, side="right") - 1
        if len(self._forms):
            indices[self._forms[indices] != forms] = -1
        return indices


def _forms(words: TokenizedTexts) -> np.ndarray:
    """Hash each word and its stems, returning an array of shape (form types, words)."""
    hashes = np.stack([words.hashes(), *map(words.stem_hashes, STEM_LENGTHS)])
    return hashes + np.arange(len(hashes), dtype=np.uint64)[:, None] * GOLDEN_GAMMA


def _iter_form_occurrences(
    examples: Sequence[_Example], max_count: int
) -> Iterator[np.ndarray]:
    """Yield each text's forms in ascending order, keeping up to ``max_count`` occurrences of each."""
    for _, words in _iter_batches(examples):
        for text_forms in np.split(_forms(words), np.cumsum(words.counts)[:-1], axis=1):
            forms = np.sort(text_forms, axis=None)
            yield np.append(
                forms[:max_count],
                forms[max_count:][forms[max_count:] != forms[:-max_count]],
            )


def _find_repeated_forms(forms: np.ndarray) -> np.ndarray:
    """Return the forms that occur more than once. This sorts the input in place."""
    forms.sort()
    return np.unique(forms[1:][forms[1:] == forms[:-1]])


def _concat_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)


def _build_chains(words: TokenizedTexts) -> TokenSequences:
    return TokenSequences(
        (_forms(words) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), words.counts
    )


def _label_words(
    words: TokenizedTexts, examples: Sequence[_Example], cues: _CueModel | None
) -> np.ndarray:
    """Label toxic words from annotated spans, falling back to the cues for unannotated texts."""
    is_inferred = np.repeat(
        [example.spans is None for example in examples], words.counts
    )
    tags = is_inferred & (cues.tags(words) if cues else False)
    offsets = counts_to_offsets(words.counts)
    for first, stop, example in zip(offsets, offsets[1:], examples):
        starts = words.starts[first:stop]
        lengths = words.lengths[first:stop]
        for start, end in example.spans or ():
            tags[first:stop] |= (starts < end) & (starts + lengths > start)
    return tags


def _top_marginals(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's highest marginals in descending order, padded with zeros."""
    top_marginals = np.zeros((len(counts), NUM_TOP_MARGINALS))
    for row, text_marginals in zip(
        top_marginals, np.split(marginals, np.cumsum(counts)[:-1])
    ):
        row[: len(text_marginals)] = np.sort(text_marginals)[::-1][:NUM_TOP_MARGINALS]
    # The scan's floating-point error depends on other texts in the batch; round so scores don't.
    return top_marginals.round(6)


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    text_ids = parent_indices(words.counts)[toxic_indices]
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | (
        np.diff(text_ids, prepend=-1) > 0
    )
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    spans = struct_array(
        start=words.starts[first],
        end=words.starts[last] + words.lengths[last],
        probability=np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        ).round(6),
    )
    return list_array(
        np.bincount(text_ids[is_span_start], minlength=len(words.counts)), spans
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding an empty text as a negative example."""
    design = np.column_stack(
        [np.ones(len(features) + 1), np.vstack([features, np.zeros(NUM_TOP_MARGINALS)])]
    )
    labels = np.append(labels, False)
    coefficients = np.zeros(NUM_TOP_MARGINALS + 1)
    for _ in range(SCORE_STEPS):
        probs = _sigmoid(design @ coefficients)
        gradient = design.T @ (probs - labels) + SCORE_RIDGE * coefficients
        hessian = (design.T * probs * (1 - probs)) @ design + SCORE_RIDGE * np.eye(
            NUM_TOP_MARGINALS + 1
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
