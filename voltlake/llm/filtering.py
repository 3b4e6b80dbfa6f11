"""Filtering of documents by deduplication decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.runtime import semi_join_keys, anti_join_keys, materialize_as_table


def filter_by_decisions(
    documents: DataFrame, decisions: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop documents that ``decisions`` marks as not ``kept``, and deduplicate the rest by id.

    Rows that share an id are treated as one document. Rows with a null id or no decision are kept.
    Only dropped or duplicated ids are joined to the documents, and all columns are preserved.
    """
    affected_ids_df = materialize_as_table(
        decisions.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
        .where("NOT kept OR copies > 1")
    )
    unaffected_df = anti_join_keys(documents, affected_ids_df.select(id_column))
    duplicates_df = semi_join_keys(
        documents, affected_ids_df.where("kept").select(id_column)
    )
    return unaffected_df.union(duplicates_df.dropDuplicates([id_column]))
