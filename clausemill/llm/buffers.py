"""Conversions between ragged Arrow arrays and flat NumPy values with offsets, for vectorized text processing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_ROW_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unpack(
    items: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes viewed as `dtype`, and the item offsets. Items must not be null."""
    items = items.cast(pa.large_binary())
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets without copying the values."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def objects(items: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return items.to_numpy(zero_copy_only=False).tolist()


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: np.typing.DTypeLike = np.int64
) -> np.ndarray:
    """Sum the scalar or vector values in each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    if is_nonempty.any():
        sums[is_nonempty] = np.add.reduceat(
            values, offsets[:-1][is_nonempty], dtype=dtype
        )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def blocks(items: pa.Array) -> Iterator[slice]:
    """Split a string, binary or list array into row slices of about 1 MB to bound memory usage."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(items.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(
        length_fn(items).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    block_starts = np.flatnonzero(np.diff(row_offsets // BLOCK_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(items)])
    )
