"""NumPy and Arrow helpers for processing bounded batches of rows within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_binary_array(
    offsets: np.ndarray, values: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Build a zero-copy Arrow binary or string array over ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(dtype or pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices with a total size of at most ``limit`` plus one row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_text_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], limit: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split text arrays, or record batches with a ``text`` column, into slices of bounded size."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for row_slice in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge connected components along the ``(left, right)`` edges and return the updated roots.

    Each element's root is the smallest element in its component.
    """
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
