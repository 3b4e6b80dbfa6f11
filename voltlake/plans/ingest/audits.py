"""Kafka topic audits for schema drift and message loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import optimizer_barrier, explode_records
from voltlake.operators.lookups import previous
from voltlake.operators.timeline import Timeline
from voltlake.session import materialize
from voltlake.sources.archive import read_messages, read_table
from voltlake.sources.payloads import (
    PAYLOAD_FIELDS,
    matches_json_type,
    parse_json_event,
)

# Offsets are packed into 64-bit (bigint) bitmasks.
WORD_BITS = 64


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each top-level JSON field is valid, missing, null or of the wrong type.

    Returns one row per declared field, even if it never occurs, and per undeclared field found.
    """
    events = read_messages(spark, data_dir).select(
        optimizer_barrier(parse_json_event(F.col("payload"))).alias("event")
    )
    fields = events.where(F.col("event").isNotNull()).lateralJoin(
        spark.tvf.variant_explode_outer(F.col("event").outer())
    )
    is_null = F.is_variant_null("value")
    counts = materialize(
        fields.groupBy(F.col("key").alias("member")).agg(
            # Count each object once, at its first field. Empty objects have one row with null pos.
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("objects"),
            F.count("*").alias("present"),
            F.count_if(is_null).alias("null_count"),
            F.count_if(~is_null & _is_mistyped("key", F.col("value"))).alias(
                "mistyped_count"
            ),
        )
    )
    object_count = counts.select(F.coalesce(F.sum("objects"), F.lit(0))).scalar()
    declared_fields = spark.range(1).select(
        explode_records(
            {"member": F.lit(field.name), "is_declared": F.lit(True)}
            for field in PAYLOAD_FIELDS
        )
    )
    observed_fields = counts.where(F.col("member").isNotNull())
    return (
        observed_fields.join(declared_fields, "member", "full")
        .fillna(0)
        .fillna(False)
        .select(
            "member",
            "is_declared",
            (F.col("present") - F.col("null_count") - F.col("mistyped_count")).alias(
                "ok_count"
            ),
            (object_count - F.col("present")).alias("missing_count"),
            "null_count",
            "mistyped_count",
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each Kafka partition, which indicate lost messages.

    Offsets are first packed into bitmasks, so only one row per 64 offsets has to be sorted.
    """
    offset = F.col("kafka_offset")
    bit_index = F.pmod(offset, WORD_BITS).cast("int")
    bitmasks = (
        read_table(spark, data_dir, "topic_messages")
        .groupBy("kafka_partition", (offset - bit_index).alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            ).alias("mask"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.max("received_at").alias("received_at"),
        )
    )
    timeline = Timeline.of(materialize(bitmasks), ["kafka_partition"], ["word"])
    with_previous_offset = timeline.annotate(
        offset_before=previous("last_offset")
    ).frame()

    leading_gap = F.col("first_offset") - F.col("offset_before") - 1
    internal_gaps = F.transform(
        F.regexp_extract_all(F.bin("mask"), F.lit("(0+)1")), F.length
    )
    gaps = F.filter(
        F.concat(F.array(leading_gap), internal_gaps), lambda length: length > 0
    )
    expected_count = F.max("last_offset") - F.min("first_offset") + 1
    message_count = F.sum(F.bit_count("mask"))
    return (
        with_previous_offset.withColumn("gaps", gaps)
        .groupBy("kafka_partition")
        .agg(
            message_count.alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gap_count"),
            (expected_count - message_count).alias("missing_offsets"),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _is_mistyped(name_column: str, value: Column) -> Column:
    """Check whether a value violates its field's declared type. Undeclared fields allow any type."""
    mismatch_checks = (
        F.when(
            F.col(name_column).isin(
                [field.name for field in PAYLOAD_FIELDS if field.kind == json_type]
            ),
            ~matches_json_type(value, json_type),
        )
        for json_type in sorted({field.kind for field in PAYLOAD_FIELDS})
    )
    return F.coalesce(*mismatch_checks, F.lit(False))
