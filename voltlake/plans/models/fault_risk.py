"""Predict the probability that a device's next reading reports a fault.

The model is a lookup table of fault rates per feature combination: the device's reported fault
class, its current and voltage relative to the fault thresholds, and its historical fault rate.
Rates for rare combinations are smoothed toward the class rate, so training is a single aggregation.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import seconds, time_literal
from voltlake.functions.common import all_not_null, smoothed_mean
from voltlake.functions.electrical import voltage_deviation
from voltlake.functions.faults import (
    DROP_THRESHOLD_PCT,
    NORMAL,
    OVERLOAD_THRESHOLD_A,
    SAG_THRESHOLD_PCT,
    has_known_fault_class,
)
from voltlake.functions.validity import is_valid
from voltlake.operators.lookups import following, row_number, running_sum
from voltlake.operators.timeline import Timeline
from voltlake.plans.models.forecasts import CUTOFF
from voltlake.session import materialize
from voltlake.sources.feeds import EVENT_ORDER, build_reading_timeline

# Prediction horizon: a reading is used as an example only if the next one follows within it.
HORIZON_SECONDS = 60

# Bucket boundaries for the fraction of overload current, voltage deviation (%) and fault rate.
LOAD_EDGES = (0.8, 0.9, 0.95, 1.0, 1.05)
DEVIATION_EDGES = (SAG_THRESHOLD_PCT, DROP_THRESHOLD_PCT, DROP_THRESHOLD_PCT / 2, 0.0)
HISTORY_EDGES = (0.1, 0.25, 0.5)
RISK_FEATURES = ["fault_num", "load_band", "voltage_band", "history_band"]
# Weight of the class-level prior, as a pseudo-count of examples.
PRIOR_EXAMPLES = 10
# Default risk for a class with no training examples.
NEUTRAL_PROBABILITY = 0.5


def fault_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on readings before ``cutoff`` and score the fault risk of those at or after it."""
    readings = build_reading_timeline(spark, data_dir, EVENT_ORDER).where(
        is_valid() & has_known_fault_class() & all_not_null("device_id", "event_time")
    )
    examples = materialize(
        build_risk_examples(readings).select(
            "reading_id",
            "next_is_fault",
            *RISK_FEATURES,
            # Training labels must also precede the cutoff to avoid data leakage.
            (F.col("next_time") < time_literal(cutoff)).alias("is_training"),
            (F.col("event_time") >= time_literal(cutoff)).alias("is_held_out"),
        )
    )
    scored = with_risk(examples.where("is_held_out"), examples.where("is_training"))
    return scored.select("reading_id", "next_is_fault", "risk")


def build_risk_examples(readings: Timeline) -> DataFrame:
    """Build features and labels for readings whose next reading falls within the horizon."""
    labeled = readings.with_columns(is_fault=F.col("fault_num") > NORMAL).annotate(
        next_time=following("event_time"),
        next_is_fault=following("is_fault"),
        readings_so_far=row_number(),
        faults_so_far=running_sum(F.col("is_fault").cast("int")),
    )
    is_within_horizon = F.col("next_time") <= F.col("event_time") + seconds(
        HORIZON_SECONDS
    )
    bucketed_features = {
        "load_band": _bucketize(F.col("current_a") / OVERLOAD_THRESHOLD_A, LOAD_EDGES),
        "voltage_band": _bucketize(voltage_deviation(), DEVIATION_EDGES),
        "history_band": _bucketize(
            F.col("faults_so_far") / F.col("readings_so_far"), HISTORY_EDGES
        ),
    }
    return labeled.frame().where(is_within_horizon).withColumns(bucketed_features)


def with_risk(examples: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``risk``, the smoothed training fault rate for each example's feature combination."""
    feature_counts = training.groupBy(*RISK_FEATURES).agg(
        F.count("*").alias("seen"), F.count_if("next_is_fault").alias("faults")
    )
    class_priors = feature_counts.groupBy("fault_num").agg(
        smoothed_mean(
            F.sum("faults"), F.sum("seen"), F.lit(NEUTRAL_PROBABILITY), 1
        ).alias("class_risk")
    )
    # Safe to broadcast: four classes and their buckets yield at most a few hundred combinations.
    joined = examples.join(F.broadcast(feature_counts), RISK_FEATURES, "left").join(
        F.broadcast(class_priors), "fault_num", "left"
    )
    prior = F.coalesce("class_risk", F.lit(NEUTRAL_PROBABILITY))
    risk = smoothed_mean(F.col("faults"), F.col("seen"), prior, PRIOR_EXAMPLES)
    return joined.select(*examples.columns, risk.alias("risk"))


def _bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index, i.e. the number of edges that the value exceeds."""
    return sum((value > edge).cast("int") for edge in edges)
