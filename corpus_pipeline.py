"""Pipeline that turns raw documents into token IDs for a training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import corpus
from voltlake.llm.encoding import encode
from voltlake.llm.exact_duplicates import find_exact_duplicates
from voltlake.llm.filtering import filter_by_decisions
from voltlake.llm.mixing import repeat_rows, unique_column_name
from voltlake.llm.near_duplicates import find_near_duplicates
from voltlake.llm.runtime import materialize_as_table
from voltlake.llm.toxicity import assess_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Scores depend only on the text, so duplicate rows score the same.
    """
    toxicity = assess_toxicity("text", corpus.train_toxicity_model(spark, sf_dir))
    return docs.where(toxicity["score"] < corpus.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest ID.

    Null text is treated as empty. Duplicate rows are reduced to one, and rows with a null ID pass
    through unchanged.
    """
    return filter_by_decisions(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts with no words form a single cluster. Duplicate rows are reduced to one, and rows with a
    null ID are kept.
    """
    return filter_by_decisions(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero, one or two copies of each document with its ID.

    Null is treated as a separate source, null text has a word count of zero, and duplicate rows
    are counted individually.
    """
    mix_col = unique_column_name(docs, "mix")
    return repeat_rows(
        corpus.build_training_mix(docs, mix_col), F.col(mix_col)["copies"]
    ).drop(mix_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``ids``, ``parity`` and ``n_tokens``.

    Null or empty text yields no token IDs. Duplicate rows are kept, and other columns are dropped.
    """
    tokens = encode("text", corpus.load_tokenizer_model(spark)).alias("tokens")
    encoded_df = docs.select("doc_id", "source", tokens).select(
        "doc_id", "source", "tokens.*"
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
