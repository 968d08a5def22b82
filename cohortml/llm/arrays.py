"""Executor-side helpers for converting between Arrow columns and flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per batch. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths) -> np.ndarray:
    """Return the parent item's index for each flattened element, given the item lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts, lengths) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor, including the first."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def bounded_slices(sizes, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``limit`` bytes, or one oversized value."""
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at the given element offsets."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return to_binary_array(data, offsets).view(pa.string())


def to_list_array(values, offsets) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def list_lengths(values: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(values).fill_null(0).to_numpy()
