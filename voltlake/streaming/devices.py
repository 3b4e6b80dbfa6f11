"""Stateful streaming jobs that maintain per-device state across samples.

Spark's per-key stateful operators would send a high-volume device's entire batch to one Python
worker. Instead, state is kept in a table keyed by device. Each batch updates only the devices it
contains and is processed in parallel across timeline slices.

Samples may be in any order within a batch. If a sample's arrival order precedes one already
processed for its device, that device's state is recomputed from the full sample history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.errors import IntegrityError
from voltlake.functions.clock import row_order_key
from voltlake.functions.common import all_not_null
from voltlake.functions.electrical import POWER_INPUT_COLUMNS, real_power
from voltlake.functions.signals import SMOOTHED_COLUMNS, SMOOTHING_PARAMS
from voltlake.operators.classification import with_fault
from voltlake.operators.joins import join_dimension, join_nullsafe
from voltlake.operators.lookups import preceding_max, previous
from voltlake.operators.ranking import last_per_key
from voltlake.operators.smoothing import (
    apply_step,
    smoothing_step,
    clamped_affine_step,
    compose_steps_per_key,
)
from voltlake.operators.timeline import Timeline
from voltlake.schemas import TIMESTAMP_TYPE
from voltlake.session import cached, materialize
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.feeds import DEVICE_KEY
from voltlake.streaming.revisions import REVISION_COLUMN, RevisionStore, with_revisions
from voltlake.streaming.runner import MicroBatch, Runner

SAMPLE_ARRIVAL_ORDER = ("received_at", "sample_id")
CLASSIFIER_INPUTS = (
    *DEVICE_KEY,
    *SAMPLE_ARRIVAL_ORDER,
    "sampled_at",
    *POWER_INPUT_COLUMNS,
)
SMOOTHER_INPUTS = (*DEVICE_KEY, *SAMPLE_ARRIVAL_ORDER, *SMOOTHING_PARAMS)

HistoryReader = Callable[[], DataFrame]

_LAST_ARRIVAL_SCHEMA = {"last_received_at": TIMESTAMP_TYPE, "last_sample_id": "bigint"}
_LAST_ARRIVAL_RENAMES = dict(zip(SAMPLE_ARRIVAL_ORDER, _LAST_ARRIVAL_SCHEMA))
_CLASSIFIER_STATE_SCHEMA = {
    "device_id": "bigint",
    "sampled_at": TIMESTAMP_TYPE,
    "power_kw": "double",
}
_CLASSIFICATION_SCHEMA = {
    "sample_id": "bigint",
    **_CLASSIFIER_STATE_SCHEMA,
    "fault_num": "int",
    "fault_indicator": "string",
}
_AVERAGES_SCHEMA = dict.fromkeys(SMOOTHED_COLUMNS.values(), "double")
_SIGNAL_STATE_SCHEMA = {
    "device_id": "bigint",
    "samples": "bigint",
    **_LAST_ARRIVAL_SCHEMA,
    **_AVERAGES_SCHEMA,
}

CLASSIFIED_SAMPLES = with_revisions(
    Table("classified_samples", _CLASSIFICATION_SCHEMA, key=("sample_id",))
)
LAST_ACCEPTED = with_revisions(
    Table(
        "last_accepted_samples",
        _CLASSIFIER_STATE_SCHEMA | _LAST_ARRIVAL_SCHEMA,
        key=DEVICE_KEY,
    )
)
SMOOTHED_SIGNALS = with_revisions(
    Table("smoothed_signals", _SIGNAL_STATE_SCHEMA, key=DEVICE_KEY)
)
# Maps sample columns to the corresponding state table columns.
_STATE_COLUMN_RENAMES = {**_LAST_ARRIVAL_RENAMES, **SMOOTHED_COLUMNS}


def classify_new_samples(samples_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Classify samples that are newer than every previously accepted sample for their device.

    ``state_df`` holds the time and power of each device's last accepted sample. Its rows are added
    to the timeline with a null arrival time, so they sort before the incoming samples.
    """
    with_power_df = samples_df.withColumn("power_kw", real_power())
    combined_df = with_power_df.unionByName(state_df, allowMissingColumns=True)
    sampled_at = F.col("sampled_at")
    previous_max_time = F.col("newest")
    accepted = (
        Timeline.of(combined_df, DEVICE_KEY, SAMPLE_ARRIVAL_ORDER)
        .without_piles()
        .annotate(newest=preceding_max(sampled_at))
        .where(previous_max_time.isNull() | (sampled_at > previous_max_time))
        .annotate(previous_power_kw=previous("power_kw"))
        .where(all_not_null("sample_id"))
    )
    return with_fault(accepted.frame()).select(*_CLASSIFICATION_SCHEMA, "received_at")


def start_fault_classification(
    samples_df: DataFrame,
    warehouse: ParquetWarehouse,
    runner: Runner,
    read_history: HistoryReader | None = None,
) -> StreamingQuery:
    """Start a query that appends fault classes, skipping incomplete, stale or duplicate samples."""
    state_store = RevisionStore(warehouse, LAST_ACCEPTED)
    is_complete = all_not_null("sampled_at", *POWER_INPUT_COLUMNS)

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            state_df = materialize(
                state_store.before(micro_batch, batch_df.select(*DEVICE_KEY).distinct())
            )
            batch_df, state_df, reset_devices_df = _resolve_out_of_order_samples(
                batch_df, state_df, read_history, CLASSIFIER_INPUTS
            )
            classified_df = classify_new_samples(
                batch_df.where(is_complete), state_df.select(*_CLASSIFIER_STATE_SCHEMA)
            )
            with cached(classified_df):
                versioned_df = classified_df.withColumn(
                    REVISION_COLUMN, F.lit(micro_batch.batch_id)
                )
                warehouse.append(CLASSIFIED_SAMPLES, versioned_df, micro_batch.name)
                latest_df = last_per_key(
                    classified_df.drop("fault_indicator"), DEVICE_KEY, ["sampled_at"]
                )
                state_store.add(
                    micro_batch, latest_df.withColumnsRenamed(_LAST_ARRIVAL_RENAMES)
                )
        if reset_devices_df is not None:
            warehouse.prune(
                CLASSIFIED_SAMPLES,
                lambda df: _drop_superseded_classifications(
                    df, reset_devices_df, micro_batch
                ),
            )

    complete_df = samples_df.where(is_complete).select(*CLASSIFIER_INPUTS)
    return runner.start(CLASSIFIED_SAMPLES.name, complete_df, process_batch)


def update_signal_states(state_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Apply samples to each device's state. Samples must not precede the state in arrival order.

    Each state row replaces its last processed sample in the timeline and acts as a constant step
    that restores the stored values.
    """
    state_to_sample_cols = {
        state_col: sample_col for sample_col, state_col in _STATE_COLUMN_RENAMES.items()
    }
    combined_df = samples_df.unionByName(
        state_df.withColumnsRenamed(state_to_sample_cols), allowMissingColumns=True
    )
    timeline = Timeline.of(
        combined_df, DEVICE_KEY, SAMPLE_ARRIVAL_ORDER
    ).one_per_position(F.desc_nulls_last("samples"))

    initial_values = {
        "samples": 0.0,
        **{name: params.start for name, params in SMOOTHING_PARAMS.items()},
    }
    smoothing_steps = {
        name: smoothing_step(F.col(name), params)
        for name, params in SMOOTHING_PARAMS.items()
    }
    steps = {
        name: F.when(
            all_not_null("samples"),
            clamped_affine_step(0.0, F.col(name).cast("double")),
        ).otherwise(step)
        for name, step in {
            "samples": clamped_affine_step(1.0, 1.0),
            **smoothing_steps,
        }.items()
    }
    updated_values = {
        name: apply_step(name, F.lit(initial))
        for name, initial in initial_values.items()
    }
    return (
        compose_steps_per_key(timeline, steps)
        .withColumns(updated_values)
        .withColumnsRenamed(_STATE_COLUMN_RENAMES)
    )


def start_smoothing(
    samples_df: DataFrame,
    warehouse: ParquetWarehouse,
    runner: Runner,
    read_history: HistoryReader | None = None,
) -> StreamingQuery:
    """Start a query that maintains each device's smoothed and clamped signals in a table."""
    state_store = RevisionStore(warehouse, SMOOTHED_SIGNALS)

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            state_df = materialize(
                state_store.before(micro_batch, batch_df.select(*DEVICE_KEY).distinct())
            )
            batch_df, state_df, _ = _resolve_out_of_order_samples(
                batch_df, state_df, read_history, SMOOTHER_INPUTS
            )
            state_store.add(micro_batch, update_signal_states(state_df, batch_df))

    return runner.start(
        SMOOTHED_SIGNALS.name, samples_df.select(*SMOOTHER_INPUTS), process_batch
    )


def _resolve_out_of_order_samples(
    batch_df: DataFrame,
    state_df: DataFrame,
    read_history: HistoryReader | None,
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Reset the state and replay the full history of devices with out-of-order samples.

    Return the samples to process, the remaining state and the reset devices (or None).
    """
    first_arrival_df = batch_df.groupBy(*DEVICE_KEY).agg(
        F.min(row_order_key(*SAMPLE_ARRIVAL_ORDER)).alias("first")
    )
    is_out_of_order = F.col("first") < row_order_key(*_LAST_ARRIVAL_SCHEMA)
    out_of_order_df = (
        join_nullsafe(state_df, first_arrival_df, DEVICE_KEY, "inner")
        .where(is_out_of_order)
        .select(*DEVICE_KEY)
    )
    if out_of_order_df.isEmpty():
        return batch_df, state_df, None
    if read_history is None:
        raise IntegrityError(
            "Samples came out of arrival order, and no history was given."
        )
    reset_devices_df = materialize(out_of_order_df)
    replay_df = _filter_by_devices(
        read_history().select(*columns), reset_devices_df, "left_semi"
    )
    samples_df = materialize(
        _filter_by_devices(batch_df, reset_devices_df, "left_anti").unionByName(
            replay_df
        )
    )
    return (
        samples_df,
        _filter_by_devices(state_df, reset_devices_df, "left_anti"),
        reset_devices_df,
    )


def _drop_superseded_classifications(
    classified_df: DataFrame, reset_devices_df: DataFrame, micro_batch: MicroBatch
) -> DataFrame:
    """Drop the classifications that earlier micro-batches wrote for the reset devices."""
    is_older = F.col(REVISION_COLUMN) < micro_batch.batch_id
    unaffected_df = _filter_by_devices(
        classified_df.where(is_older), reset_devices_df, "left_anti"
    )
    return unaffected_df.unionByName(classified_df.where(~is_older))


def _filter_by_devices(df: DataFrame, devices_df: DataFrame, how: str) -> DataFrame:
    # Wrap the join key in a struct so that null device IDs match each other.
    join_key = F.struct(*DEVICE_KEY).alias("_device")
    joined_df = join_dimension(
        df.select("*", join_key), devices_df.select(join_key), "_device", how
    )
    return joined_df.drop("_device")
