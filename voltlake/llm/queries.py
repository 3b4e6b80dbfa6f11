"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import corpus
from voltlake.llm.encoding import encode_and_check
from voltlake.llm.exact_duplicates import ExactDeduplicator
from voltlake.llm.extraction import extract_main_text
from voltlake.llm.language import fit_language_classifier, identify_language
from voltlake.llm.near_duplicates import find_near_duplicates
from voltlake.llm.neighbours import NeighbourIndex
from voltlake.llm.token_counts import count_tokens
from voltlake.llm.toxicity import assess_toxicity
from voltlake.llm.warc import read_warc, write_warc
from voltlake.session import new_scratch_dir
from voltlake.sources.archive import table_path

QUERY_ID_STEP = 100


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = corpus.read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    matches = NeighbourIndex.fit(embeddings).search(queries)
    return matches.toDF("query_id", "rank", "vec_id", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    documents = corpus.read_table(spark, data_dir, "documents")
    model = fit_language_classifier(documents.where(~corpus.is_held_out()))
    return documents.select(
        "doc_id", identify_language("text", model).alias("found")
    ).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_near_duplicates(corpus.read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    articles = extract_main_text(corpus.read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens without encoding it."""
    documents = corpus.read_table(spark, data_dir, "documents")
    counts = count_tokens("text", corpus.load_tokenizer_model(spark, model_path))
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and report the retained copy of each document."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), new_scratch_dir(spark)
    )
    return deduplicator.catch_up().decisions()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their target weights and report how many words each document contributes."""
    documents = corpus.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return corpus.build_training_mix(documents, columns=["doc_id", "source"]).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "source",
        "mix.copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    warc_dir = new_scratch_dir(spark)
    write_warc(corpus.read_table(spark, data_dir, "pages"), warc_dir)
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"]
    is_revisit = headers["warc-type"] == "revisit"
    payload_bytes = F.when(is_revisit, content_length.cast("long")).otherwise(
        F.length("payload")
    )
    return read_warc(spark, warc_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document, validate the token ids against SentencePiece and decode them."""
    documents = corpus.read_table(spark, data_dir, "documents")
    tokens = encode_and_check("text", corpus.load_tokenizer_model(spark, model_path))
    encoded = documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split, then score all documents and flag toxic spans."""
    documents = corpus.read_table(spark, data_dir, "documents")
    toxicity = assess_toxicity("text", corpus.train_toxicity_model(spark, data_dir))
    return documents.select("doc_id", toxicity.alias("found")).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "found.score",
        (F.col("found.score") >= corpus.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "found.spans",
    )
