"""Executor-side smoothing: a segmented prefix scan of steps over sorted Arrow batches.

A step is the function ``y -> clip(scale * y + shift, low, high)``. Steps are closed under
composition, so the prefixes of n steps can be computed pairwise with vectorized operations.

Each array column represents one step. The rows hold its ``STEP_FIELDS``, followed by a flag that is
1 if the step starts a new group and therefore resets the scan.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

STEP_FIELDS = ("scale", "shift", "low", "high")


def compose_steps(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose two arrays of steps pairwise, applying ``first`` and then ``second``."""
    scale, shift, low, high, opens_group = second
    transformed = first[1:4] * scale + shift
    composed = np.vstack(
        [
            first[0] * scale,
            transformed[0],
            np.clip(transformed[1:], low, high),
            first[4],
        ]
    )
    return np.where(opens_group == 1, second, composed)


def compose_prefixes(steps: np.ndarray) -> np.ndarray:
    """Compose each step with all preceding steps in its group (an inclusive scan)."""
    num_steps = steps.shape[1]
    if num_steps < 2:
        return steps
    pair_prefixes = compose_prefixes(compose_steps(steps[:, :-1:2], steps[:, 1::2]))
    prefixes = steps.copy()
    prefixes[:, 1::2] = pair_prefixes
    prefixes[:, 2::2] = compose_steps(
        pair_prefixes[:, : (num_steps - 1) // 2], steps[:, 2::2]
    )
    return prefixes


def scan_batches(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    opens_group: str,
    is_wanted: str,
) -> Iterator[pa.RecordBatch]:
    """Prefix scan the steps in ``columns`` per group and yield the rows flagged by ``is_wanted``.

    Only the last row is carried between batches, so a group doesn't have to fit in memory.
    """
    carry = {name: np.zeros((len(STEP_FIELDS) + 1, 1)) for name in columns}
    for batch in batches:
        start_flags = batch[opens_group].to_numpy(zero_copy_only=False)
        for name in columns:
            fields = [field.to_numpy() for field in batch[name].flatten()]
            steps = compose_prefixes(
                np.hstack([carry[name], np.vstack([*fields, start_flags])])
            )
            carry[name] = steps[:, -1:]
            composed = pa.StructArray.from_arrays(
                list(steps[:-1, 1:]), type=batch[name].type
            )
            index = batch.schema.get_field_index(name)
            batch = batch.set_column(index, batch.schema.field(index), composed)
        yield batch.filter(batch[is_wanted])
