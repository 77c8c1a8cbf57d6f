"""NumPy and Arrow batch helpers for operator code that runs on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def make_batch(**columns) -> pa.RecordBatch:
    """Build a record batch from the named columns, in the order given."""
    return pa.RecordBatch.from_pydict(columns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position in its run of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of whole texts, about ``max_bytes`` each, to bound intermediate array sizes."""
    return slice_by_size(byte_lengths(texts), max_bytes)


def split_text_batches(
    batches: Batches, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values; null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` between consecutive offsets as one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of :func:`matrix_to_binary` back into a matrix."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix of doubles, zero-padded to ``width`` columns."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` with the given sizes. An empty run sums to 0."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums
