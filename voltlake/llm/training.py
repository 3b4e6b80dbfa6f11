"""Training utilities shared by both classifiers: bounded sampling of labelled texts and an optimizer."""

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.runtime import ship_library_to_executors, materialize_as_table

# Each label's hashes are prefiltered to about twice the target count, plus this margin.
SPARE_SAMPLE_HASHES = 100

Model = TypeVar("Model")


def fit_on_executor(sample_df: DataFrame, fit: Callable[..., Model]) -> Model:
    """Run ``fit`` on one executor and return the model to the driver.

    ``fit`` receives the texts, labels and any annotations from :func:`draw_balanced_sample`.
    """
    ship_library_to_executors(sample_df.sparkSession)
    input_columns = sample_df.drop("lot").columns

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=itemgetter("lot"))
        model = fit(*([row[name] for row in rows] for name in input_columns))
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    model_rows = sample_df.repartition(1).mapInArrow(train, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(*([] for _ in input_columns))
    )


def draw_balanced_sample(
    labelled_df: DataFrame,
    text_column: str,
    label_column: str,
    max_documents: int,
    max_bytes: int,
    annotations_column: str | None = None,
) -> DataFrame:
    """Sample distinct, untruncated texts and their labels, splitting both limits evenly by label.

    Sampling uses a hash of the text and label (the ``lot`` column), so it is independent of ids and
    partitioning, and duplicates count once. Rows missing a label or text are dropped.
    ``annotations_column`` is returned as ``marks``; if duplicates disagree, the maximum is kept.
    """
    columns = {"text": F.col(text_column).cast("string"), "label": F.col(label_column)}
    if annotations_column is not None:
        columns["marks"] = F.col(annotations_column)
    examples_df = labelled_df.select(
        *(column.alias(name) for name, column in columns.items())
    )
    examples_df = examples_df.where(F.col("label").isNotNull() & (F.col("text") != ""))
    examples_df = examples_df.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("text", "label"), 1)
    )
    hashes_df = materialize_as_table(
        examples_df.select(
            "label", "lot", F.octet_length("text").alias("size")
        ).distinct()
    )
    lowest_hashes = pa.array(
        _select_lowest_hashes(hashes_df, max_documents, max_bytes), pa.int64()
    )
    selected_hashes_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"lot": lowest_hashes})
    )
    grouped_by_hash = examples_df.join(F.broadcast(selected_hashes_df), "lot").groupBy(
        "lot"
    )
    sample_df = grouped_by_hash.agg(*(F.max(name).alias(name) for name in columns))
    return sample_df.withColumn("text", F.make_valid_utf8("text"))


def _select_lowest_hashes(
    hashes_df: DataFrame, max_documents: int, max_bytes: int
) -> Iterator[int]:
    """Yield each label's lowest hashes within its quota, collecting few rows even for common labels."""
    counts_df = materialize_as_table(hashes_df.groupBy("label").count())
    num_labels = counts_df.count() or 1
    if num_labels > max_documents:
        raise ValueError(
            f"{max_documents} documents can't represent {num_labels} labels."
        )
    document_quota = max_documents // num_labels
    byte_quota = max_bytes // num_labels
    is_low_hash = (
        F.col("lot") / 2.0**63 * F.col("count")
        <= 2 * document_quota + SPARE_SAMPLE_HASHES
    )
    candidates_df = hashes_df.join(F.broadcast(counts_df), "label").where(
        is_low_hash & (F.col("size") <= byte_quota)
    )
    document_counts = Counter()
    byte_counts = Counter()
    for sample_hash, label, size in sorted(
        candidates_df.select("lot", "label", "size").collect()
    ):
        document_counts[label] += 1
        byte_counts[label] += size
        if (
            document_counts[label] <= document_quota
            and byte_counts[label] <= byte_quota
        ):
            yield sample_hash


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-8

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Take one optimization step. ``gradients`` must be in the same order as the parameters."""
        self._steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self.EPSILON)
            )
