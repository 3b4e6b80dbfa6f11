"""Enrich raw sensor samples and publish them as telemetry events."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltlake.errors import IntegrityError
from voltlake.functions import electrical
from voltlake.functions.clock import MICROS_PER_SECOND, epoch_micros
from voltlake.functions.common import all_not_null, percentage
from voltlake.operators.classification import classify_samples
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.broker import Topic
from voltlake.sources.feeds import (
    read_distinct_samples,
    build_sample_timeline,
    canonical_source_id,
)
from voltlake.sources.payloads import decode_messages, encode_event

log = logging.getLogger(__name__)

OUTBOX = Table(
    "outbox",
    {
        "sample_id": "bigint",
        "device_id": "bigint",
        "power_kw": "double",
        "fault_num": "int",
        "payload": "string",
    },
    key=("sample_id",),
)
DELIVERIES = Table(
    "delivered_samples",
    {"topic": "string", "sample_id": "bigint"},
    key=("topic", "sample_id"),
    per_load=True,
)
PUBLISH_REPORTS = Table(
    "publish_reports",
    {
        "run": "string",
        "sent": "bigint",
        "not_sent": "bigint",
        "error_rate_pct": "double",
    },
    key=("run",),
    per_load=True,
)


def telemetry_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish one JSON event per complete sample, with derived power values and fault class.

    Events are sent to the ``kafka://`` address in ``topic``, skipping those already delivered.
    Without a topic, they overwrite the warehouse's ``outgoing/telemetry`` directory as JSON Lines.
    Samples missing a timestamp, voltage, current or power factor can't be published. Each run
    stores and logs their percentage as its error rate.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    run_id = uuid.uuid4().hex
    samples = classify_samples(
        build_sample_timeline(spark, data_dir, *electrical.POWER_INPUT_COLUMNS)
    )
    observation = Observation()
    observed = samples.observe(observation, F.count("*").alias("messages"))
    messages = warehouse.store(OUTBOX, observed.withColumn("payload", sample_payload()))
    sent_count = observation.get["messages"]
    if topic:
        _send_to_topic(messages, topic, warehouse)
    else:
        _send_to_folder(messages, f"{warehouse.root}/outgoing/telemetry", sent_count)

    required_columns = ("sampled_at", *electrical.POWER_INPUT_COLUMNS)
    unsent_count = (
        read_distinct_samples(spark, data_dir, *required_columns)
        .where(~all_not_null(*required_columns))
        .count()
    )
    _write_publish_report(warehouse, run_id, sent_count, unsent_count)
    return messages


def sample_payload() -> Column:
    """Build the JSON payload for a classified sample, rounding only the derived values."""
    power = F.col("power_kw")
    derived = {
        "power_kw": power,
        "reactive_power_kvar": electrical.reactive_power(
            electrical.apparent_power(), power
        ),
        "grid_in_kw": electrical.grid_import(power),
        "grid_out_kw": electrical.grid_export(power),
        "voltage_fluct_pct": electrical.voltage_deviation(),
    }
    # Use a decimal to avoid scientific notation and preserve microsecond precision.
    epoch_seconds = epoch_micros("sampled_at").cast("decimal(19,0)") / MICROS_PER_SECOND
    return encode_event(
        {
            "epoch_seconds": epoch_seconds.cast("decimal(19,6)"),
            **{
                column: electrical.round_for_reporting(value)
                for column, value in derived.items()
            },
        }
    )


def _send_to_topic(
    messages: DataFrame, address: str, warehouse: ParquetWarehouse
) -> None:
    """Send undelivered messages to the topic and record their delivery.

    Delivery is at-least-once: messages are resent only after a crash between the two steps.
    """
    with_topic = messages.withColumn(
        "topic", F.lit(canonical_source_id(warehouse.spark, address))
    )
    undelivered = with_topic.join(
        warehouse.read(DELIVERIES), list(DELIVERIES.key), "left_anti"
    )
    Topic.at(address).send(undelivered)
    warehouse.append(DELIVERIES, undelivered, uuid.uuid4().hex)


def _send_to_folder(messages: DataFrame, folder: str, expected_count: int) -> None:
    """Write the payloads as UTF-8 JSON Lines and verify that a consumer can decode them all."""
    messages.select("payload").write.mode("overwrite").text(folder)
    decoded_count = decode_messages(
        messages.sparkSession.read.text(folder).toDF("payload"), ()
    ).count()
    if decoded_count != expected_count:
        raise IntegrityError(
            f"Only {decoded_count} of {expected_count} messages in {folder} decode."
        )


def _write_publish_report(
    warehouse: ParquetWarehouse, run_id: str, sent_count: int, unsent_count: int
) -> None:
    report = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run"),
        F.lit(sent_count).alias("sent"),
        F.lit(unsent_count).alias("not_sent"),
        percentage(F.lit(unsent_count), F.lit(sent_count + unsent_count)).alias(
            "error_rate_pct"
        ),
    )
    warehouse.append(PUBLISH_REPORTS, report, run_id)
    log.info("published: %s", report.first().asDict())
