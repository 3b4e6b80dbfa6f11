"""Corpus table readers and the operator settings applied to those tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.mixing import (
    mix_sources,
    prose_quality,
    round_robin_weights,
    word_count,
)
from voltlake.llm.pieces import read_model
from voltlake.llm.toxicity import ToxicityModel, fit_toxicity
from voltlake.operators.joins import join_dimension
from voltlake.session import configure_session
from voltlake.sources.archive import table_path

NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~is_held_out())
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity(join_dimension(documents, labels, "doc_id", "inner"))


def load_tokenizer_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Load the SentencePiece model at ``path``, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        path = (
            Path(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER_FILE).absolute().as_uri()
        )
    return read_model(spark, path)


def build_training_mix(
    documents: DataFrame, output: str = "mix", columns: Sequence[str] | None = None
) -> DataFrame:
    """Mix sources by word count, preferring plain prose when a source is only partly sampled.

    If the text isn't needed downstream, pass the ``columns`` to keep to avoid rescanning it.
    """
    weights = round_robin_weights(SOURCE_WEIGHTS)
    size = word_count("text")
    quality = prose_quality("text")
    return mix_sources(
        documents,
        weights,
        size,
        quality,
        BUDGET_SHARE,
        MAX_EPOCHS,
        output=output,
        columns=columns,
    )
