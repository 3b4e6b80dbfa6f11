"""Rule-based fault detection on raw measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null
from voltlake.functions.electrical import POWER_INPUT_COLUMNS
from voltlake.functions.faults import (
    SPIKE_THRESHOLD_RATIO,
    classify_fault,
    relative_power_change,
)
from voltlake.functions.validity import is_valid
from voltlake.operators.classification import classify_samples, with_previous_power
from voltlake.operators.lookups import previous
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.feeds import (
    EVENT_ORDER,
    build_reading_timeline,
    build_sample_timeline,
)
from voltlake.streaming.devices import (
    CLASSIFIED_SAMPLES,
    CLASSIFIER_INPUTS,
    start_fault_classification,
)
from voltlake.streaming.replay import Replay

CLASSIFICATION_COLUMNS = ("sample_id", "device_id", "fault_num", "fault_indicator")


def power_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose power differs by more than 50% from the device's previous sample."""
    power = F.col("power_kw")
    previous_power = F.col("previous_power_kw")
    spike_pct = (relative_power_change(power, previous_power) * 100).alias("spike_pct")
    samples = with_previous_power(
        build_sample_timeline(spark, data_dir, *POWER_INPUT_COLUMNS)
    )
    power_changes = samples.select(
        "sample_id", "device_id", "sampled_at", power, previous_power, spike_pct
    )
    return power_changes.where(F.col("spike_pct") > SPIKE_THRESHOLD_RATIO * 100)


def fault_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each complete sample as normal, voltage drop, overload or blackout risk.

    Samples are processed in event-time order per device, regardless of arrival order.
    """
    samples = build_sample_timeline(spark, data_dir, *POWER_INPUT_COLUMNS)
    return classify_samples(samples).select(*CLASSIFICATION_COLUMNS)


def fault_classification_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Replay the samples as a stream and classify them in arrival order.

    A sample that isn't newer than its device's last accepted sample is dropped as stale.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    consumer = CLASSIFIED_SAMPLES.name
    replay = Replay(warehouse, consumer, data_dir, "sensor_samples", CLASSIFIER_INPUTS)
    for samples in replay.steps(continuous):
        query = start_fault_classification(
            samples, warehouse, replay.runner(), replay.released
        )
        query.awaitTermination()
    return warehouse.read(CLASSIFIED_SAMPLES).select(*CLASSIFICATION_COLUMNS)


def fault_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate device-reported fault numbers against the rule-based classification."""
    readings = (
        build_reading_timeline(spark, data_dir, EVENT_ORDER)
        .where(is_valid() & all_not_null("event_time", "voltage_fluct_pct"))
        .annotate(previous_power_kw=previous("power_kw"))
        .frame()
    )
    rule_fault_num = classify_fault(
        F.col("power_kw"), F.col("previous_power_kw"), F.col("voltage_fluct_pct")
    )
    return readings.groupBy(
        F.col("fault_num").alias("reported_fault_num"),
        rule_fault_num.alias("rule_fault_num"),
    ).agg(
        F.count("*").alias("readings"), F.count_distinct("device_id").alias("devices")
    )
