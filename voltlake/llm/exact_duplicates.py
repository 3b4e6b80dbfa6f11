"""Streaming exact deduplication over an append-only directory of Parquet files.

Streaming state is stored in RocksDB and never expires. For each digest it holds the id and locator
(file and row index) of the first-seen document (the ``witness`` column), but no text. When a later
document has the same digest, both texts are fetched by locator and compared byte for byte, so a
hash collision cannot merge different texts. The results are appended to a ledger table.

Texts are equal if they are identical after ASCII lower-casing. Null is treated as empty.
"""

import hashlib
import re
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.filesystem import Location
from voltlake.llm.lanes import Lanes, compute_salt_count
from voltlake.llm.runtime import (
    semi_join_keys,
    ship_library_to_executors,
    materialize_as_table,
)
from voltlake.session import overridden, configure_session, new_scratch_dir
from voltlake.sources.archive import BATCH_BYTES_PER_CORE

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every state partition preallocates megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Target rows per salt when comparing candidate duplicates with the first-seen document. Salts hold
# more rows once the salt count reaches its cap.
HITS_PER_SALT = 64
LEDGER_SCHEMA = (
    "id long, digest binary, witness_id long, state_key binary, collision binary"
)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or directory ``source``, keeping its state in ``state_dir``.

    Source files may be added, but must not be modified or deleted, since locators point into them.
    The state key is the first ``key_bytes`` bytes of the SHA-256 digest. A shorter key reduces the
    state size without affecting results.
    """

    spark: SparkSession
    source: str
    state_dir: str
    id_column: str = "doc_id"
    text_column: str = "text"
    key_bytes: int = 32

    def catch_up(self) -> "ExactDeduplicator":
        """Process all new files. To recover from a failure, rerun with the same directories."""
        ship_library_to_executors(configure_session(self.spark))
        incoming_df = self._arrivals()
        # Order by batch timestamp first, so later batches never replace the first-seen document.
        first_seen = F.min(F.struct("since", "id", "locator"))
        state_df = (
            incoming_df.withColumn("since", F.current_timestamp())
            .groupBy("state_key")
            .agg(first_seen.alias("witness"), F.count("*").alias("seen"))
        )
        writer = (
            incoming_df.unionByName(state_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .trigger(availableNow=True)
            .foreachBatch(self._record)
        )
        with ExitStack() as stack:
            for name, value in STATE_STORE_CONFIG.items():
                stack.enter_context(overridden(self.spark, name, value))
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def decisions(self) -> DataFrame:
        """Return each processed row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        The largest id in each duplicate group is kept. Repeated rows each count towards the group
        size and get the same decision. A null id is kept only if its group has no non-null id.
        """
        ledger_dir = f"{self.state_dir}/ledger"
        Location(self.spark, ledger_dir).make_folder()
        ledger_df = self.spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
        keyed_df = ledger_df.select(
            "id", "digest", F.struct("state_key", "collision").alias("content")
        )
        groups_df = keyed_df.groupBy("content").agg(
            F.max("id").alias("last"), F.count("*").alias("count")
        )
        duplicates_df = materialize_as_table(groups_df.where("count > 1"))
        joined_df = Lanes.plan(duplicates_df, "content", "id").join(
            keyed_df, duplicates_df, "left"
        )
        keep_id = F.coalesce("last", "id")
        return joined_df.select(
            F.col("id").alias(self.id_column),
            keep_id.alias("keep_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _arrivals(self) -> DataFrame:
        path = self.source
        if Location(self.spark, path).is_file():
            # The file stream source rejects a single file path, but accepts a glob that matches it.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        cores = self.spark.sparkContext.defaultParallelism
        source_df = (
            self.spark.readStream.schema(self._schema)
            .option("maxFileAge", "36500d")
            .option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
            .parquet(path)
        )
        digest = F.arrow_udf(_compute_digests, "binary")(self._content)
        return source_df.select(
            F.col(self.id_column).alias("id"),
            _row_locator().alias("locator"),
            digest.alias("digest"),
        ).withColumn("state_key", F.substring("digest", 1, self.key_bytes))

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch's ledger partition, overwriting it so that replays are idempotent.

        The batch holds the new documents and the state rows for their digests. A text that differs
        from the first-seen text is stored in full as ``collision``, which is part of the group key.
        """
        batch_df = materialize_as_table(batch_df)
        state_df = batch_df.where("seen IS NOT NULL").select(
            "state_key", "witness", "seen"
        )
        incoming_df = batch_df.where("seen IS NULL").drop("witness", "seen")
        joined_df = materialize_as_table(
            Lanes.plan(state_df, "state_key", "locator", "seen").join(
                incoming_df, state_df
            )
        )
        candidates_df = joined_df.where(F.col("locator") != F.col("witness.locator"))
        ledger_df = joined_df.join(
            materialize_as_table(self._collisions(candidates_df)), "locator", "left"
        ).select(
            "id",
            "digest",
            F.col("witness.id").alias("witness_id"),
            "state_key",
            "collision",
        )
        ledger_df.write.mode("overwrite").parquet(
            f"{self.state_dir}/ledger/batch={batch_id}"
        )

    def _collisions(self, candidates_df: DataFrame) -> DataFrame:
        """Return the locator and normalised text of rows that differ from the first-seen text."""
        salt = F.pmod(
            F.xxhash64("locator"),
            compute_salt_count(self.spark, F.col("seen"), HITS_PER_SALT),
        )
        candidates_df = candidates_df.select(
            "locator", F.col("witness.locator").alias("witness"), salt.alias("lane")
        )
        locators_df = candidates_df.withColumn(
            "locator", F.explode(F.array("locator", "witness"))
        ).distinct()
        texts_df = materialize_as_table(
            self._with_content(materialize_as_table(locators_df))
        )
        is_first_seen = F.col("locator") == F.col("witness")
        first_seen_df = texts_df.where(is_first_seen).select(
            "witness", "lane", F.col("content").alias("known")
        )
        return (
            texts_df.where(~is_first_seen)
            .join(first_seen_df.hint("merge"), ["witness", "lane"])
            .where(F.col("content") != F.col("known"))
            .select("locator", F.col("content").alias("collision"))
        )

    def _with_content(self, locators_df: DataFrame) -> DataFrame:
        """Fetch the normalised text at each row's locator, reading only the referenced files.

        The paths are collected to the driver, but are a subset of those Spark already lists there.
        """
        paths = [
            row.file for row in locators_df.select("locator.file").distinct().collect()
        ]
        source_df = (
            locators_df.sparkSession.read.schema(self._schema)
            .parquet(self.source)
            .where(F.col("_metadata.file_path").isin(paths))
            .select(_row_locator().alias("locator"), self._content.alias("content"))
        )
        locator_hash = F.xxhash64("locator").alias("slot")
        matched_df = semi_join_keys(
            source_df.select("*", locator_hash), locators_df.select(locator_hash)
        )
        joined_df = matched_df.join(
            locators_df.select("*", locator_hash).hint("merge"), ["slot", "locator"]
        )
        return joined_df.withColumn(
            "content", F.arrow_udf(_normalise_case, "binary")("content")
        )

    @property
    def _schema(self) -> str:
        return f"`{self.id_column}` long, `{self.text_column}` string"

    @property
    def _content(self) -> Column:
        return F.coalesce(self.text_column, F.lit("")).cast("binary")


def find_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Run a DataFrame through a new :class:`ExactDeduplicator` and return its decisions.

    Other columns are ignored, texts are compared in full, and empty input returns no rows.
    """
    spark = documents.sparkSession
    scratch_dir = new_scratch_dir(documents.sparkSession)
    staged_df = documents.select(
        F.col(id_column).cast("long"), F.col(text_column).cast("string")
    )
    staged_df.write.parquet(f"{scratch_dir}/source", compression="zstd")
    deduplicator = ExactDeduplicator(
        spark, f"{scratch_dir}/source", scratch_dir, id_column, text_column
    )
    return deduplicator.catch_up().decisions()


def _row_locator() -> Column:
    metadata = F.col("_metadata")
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))


def _normalise_case(contents: pa.Array) -> pa.Array:
    return pc.ascii_lower(contents.cast(pa.binary()).view(pa.string())).view(
        pa.binary()
    )


def _compute_digests(contents: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(text.as_buffer()).digest() for text in _normalise_case(contents)
    )
    return pa.array(digests, pa.binary())
