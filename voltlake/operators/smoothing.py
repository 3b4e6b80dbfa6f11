"""Exponential moving averages over a timeline, with optional clamping.

Each value depends on the previous one, but a prefix scan avoids processing a skewed device in a
single task. Each row is a step ``y -> clip(scale * y + shift, low, high)``. A slice's steps are
composed into one function of its initial value, and chaining those functions yields the correct
initial value for every slice.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.signals import UNBOUNDED, Smoothing
from voltlake.operators import step_scan
from voltlake.operators.slicing import SLICE
from voltlake.operators.timeline import Timeline

# Pickle the scan module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(step_scan)


def clamped_affine_step(
    scale: float, shift: Column | float, limits: tuple[float, float] = UNBOUNDED
) -> Column:
    """Build a step that multiplies by ``scale``, adds ``shift`` and clamps to ``limits``."""
    fields = zip(step_scan.STEP_FIELDS, (scale, shift, *limits), strict=True)
    return F.struct(*(F.lit(value).alias(name) for name, value in fields))


def smoothing_step(value: Column, smoothing: Smoothing) -> Column:
    """Build the moving average update step for ``value``; a null leaves the average unchanged."""
    update_step = clamped_affine_step(
        smoothing.inertia, (1 - smoothing.inertia) * value, smoothing.limits
    )
    return F.when(value.isNotNull(), update_step).otherwise(
        clamped_affine_step(1.0, 0.0)
    )


def apply_step(column: str, initial: Column) -> Column:
    """Apply the single or composed step in ``column`` to the value ``initial``."""
    scale, shift, low, high = (
        F.col(f"{column}.{name}") for name in step_scan.STEP_FIELDS
    )
    return F.least(F.greatest(scale * initial + shift, low), high)


def smooth(timeline: Timeline, signals: Mapping[str, Smoothing]) -> DataFrame:
    """Replace each signal column with its moving average up to and including the current row."""
    steps = {
        name: smoothing_step(F.col(name), smoothing)
        for name, smoothing in signals.items()
    }
    initial_values = {
        name: F.lit(smoothing.start) for name, smoothing in signals.items()
    }
    df = _compose_steps(timeline.rows, timeline.slice_keys, timeline.order, steps)
    if timeline.is_cut:
        key_window = Window.partitionBy(*timeline.keys).orderBy(SLICE)
        slice_starts = _compose_across_slices(
            timeline, timeline.cut_rows(), steps, only_last=False
        ).select(
            *timeline.slice_keys,
            *(
                F.lag(apply_step(name, value)).over(key_window).alias(f"_start_{name}")
                for name, value in initial_values.items()
            ),
        )
        df = timeline.join_per_slice(df, slice_starts)
        initial_values = {
            name: F.coalesce(f"_start_{name}", value)
            for name, value in initial_values.items()
        }
    averages = {name: apply_step(name, value) for name, value in initial_values.items()}
    return df.withColumns(averages).select(*timeline.frame().columns)


def compose_steps_per_key(timeline: Timeline, steps: Mapping[str, Column]) -> DataFrame:
    """Return the last row per key, with each step column composed over all of the key's rows."""
    if timeline.is_cut:
        composed = _compose_across_slices(
            timeline, timeline.rows, steps, only_last=True
        )
    else:
        composed = _compose_steps(
            timeline.rows, timeline.slice_keys, timeline.order, steps, only_last=True
        )
    return composed.select(*timeline.keys, *timeline.order, *steps)


def _compose_steps(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Column],
    only_last: bool = False,
) -> DataFrame:
    """Compose each row's steps with all preceding steps in its group."""
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    flags = {
        "_opens_group": F.lag(F.lit(False), 1, True).over(window),
        "_is_wanted": (
            F.lead(F.lit(False), 1, True).over(window) if only_last else F.lit(True)
        ),
    }
    sorted_df = (
        df.withColumns(flags)
        .sortWithinPartitions(*group_keys, *order_by)
        .withColumns(dict(steps))
    )
    scan = partial(
        step_scan.scan_batches,
        columns=[*steps],
        opens_group="_opens_group",
        is_wanted="_is_wanted",
    )
    return sorted_df.mapInArrow(scan, sorted_df.schema).drop(*flags)


def _compose_across_slices(
    timeline: Timeline, df: DataFrame, steps: Mapping[str, Column], only_last: bool
) -> DataFrame:
    """Return the last row of each slice, with all of its key's steps composed up to that row."""
    slice_ends = _compose_steps(
        df, timeline.slice_keys, timeline.order, steps, only_last=True
    )
    return _compose_steps(
        slice_ends,
        timeline.keys,
        [SLICE],
        {name: F.col(name) for name in steps},
        only_last,
    )
