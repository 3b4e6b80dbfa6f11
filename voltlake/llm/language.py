"""Language identification with a byte-level convolutional network."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.batches import map_texts, struct_array
from voltlake.llm.byte_network import TRAINING_STEPS, ByteNetwork, Tape
from voltlake.llm.training import draw_balanced_sample, fit_on_executor

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and its language labels. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[str], steps: int = TRAINING_STEPS
    ) -> "LanguageModel":
        """Train on texts and their language labels."""
        if not texts:
            return cls((), None)
        languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
        return cls(tuple(languages), ByteNetwork.fit(Tape.of(texts), class_ids, steps))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang`` and ``score`` for non-null texts."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.network is not None and has_letter.any():
            probabilities = self.network.classify(
                Tape.of(texts.filter(has_letter).to_pylist())
            )
            class_ids[has_letter] = probabilities.argmax(axis=1)
            scores[has_letter] = probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(lang=labels.take(class_ids), score=scores)


def fit_language_classifier(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train on a language-balanced sample of at most ``max_documents`` texts and ``max_bytes``.

    Rows with no label or text are dropped, and duplicates count once. With no training data, the
    model labels every text as undetermined.
    """
    examples_df = labelled_df.select(text_column, F.col(label_column).cast("string"))
    sample = draw_balanced_sample(
        examples_df, text_column, label_column, max_documents, max_bytes
    )
    return fit_on_executor(sample, partial(LanguageModel.fit, steps=steps))


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely ``lang`` and its probability as ``score``.

    Null texts and texts with no letters get ``und`` with a score of 0. Ties go to the language that
    sorts first. The result depends only on the text, not on row ids, duplicates or other columns.
    """
    return map_texts(text, model.identify, "lang string, score double")
