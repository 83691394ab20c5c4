"""Utilities for processing Arrow batches of text in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrays derived from a slice take about 20 times its size and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps an array of texts to one result per text.

    Spark allows invalid UTF-8 in strings; `func` receives those bytes as replacement characters.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    # Spark would evaluate a deterministic UDF a second time when filtering on its result.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda text: udf(F.make_valid_utf8(text))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` column exceeds `max_bytes` by at most one value."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_bytes(batch["text"], max_bytes)
            if batch.num_rows
        )
        # Workers are reused, and memory held in Arrow's pool is unavailable to NumPy in later jobs.
        pa.default_memory_pool().release_unused()


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, start + length)`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment delimited by `bounds`."""
    return np.diff(lengths_to_bounds(values)[bounds])


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment delimited by `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment delimited by `bounds` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and bounds that were passed to `pack_binary`."""
    lengths = np.asarray(pc.binary_length(column)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths_to_bounds(
        lengths
    )


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_bounds(sizes)[:-1] // max_bytes)) + 1
    ).tolist()
    return [
        slice(start, end)
        for start, end in zip([0, *split_points], [*split_points, len(texts)])
    ]
