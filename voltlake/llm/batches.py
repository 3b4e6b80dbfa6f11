"""Helpers for applying vectorised functions to a text column in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.runtime import ship_library_to_executors

# Vectorised code uses tens of bytes per character; this size keeps the working set in CPU cache.
CHUNK_BYTES = 256 * 1024
CHUNK_ROWS = 8192


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
) -> Column:
    """Map ``func`` over texts in an Arrow UDF. Texts are never split; nulls are passed as empty."""
    ship_library_to_executors(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).fill_null(0).to_numpy()
            for rows in chunk_slices(
                np.maximum(sizes, chunk_bytes // chunk_rows), chunk_bytes
            ):
                yield func(_sanitise_utf8(batch[rows]))

    return F.arrow_udf(process_batches, return_type)(as_column(text).cast("string"))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; an oversized row gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _sanitise_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with U+FFFD, since Spark doesn't validate string encoding."""
    texts = texts.fill_null("").cast(pa.string())
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.cast("binary").to_pylist()]
        )
    return texts
