"""Executor-side helpers for ragged arrays, which store many rows in one flat array delimited by ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

ArrowArray = pa.Array | pa.ChunkedArray
RaggedArray = tuple[np.ndarray, np.ndarray]

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _to_contiguous(values: ArrowArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def binary_to_ragged(values: ArrowArray) -> RaggedArray:
    """Convert an Arrow string or binary array to flat bytes and row offsets. Nulls become empty rows."""
    values = _to_contiguous(values.cast(pa.large_binary())).fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_to_ragged(lists: ArrowArray) -> RaggedArray:
    """Convert an Arrow list array to flat values and row offsets. Nulls become empty rows."""
    lists = _to_contiguous(lists)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array that shares memory with ``values`` (zero-copy)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ragged_to_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_ranges(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, stop)`` row ranges of at most ``batch_size`` values, plus the remainder of the last row."""
    return pairwise(group_offsets(offsets[:-1] // batch_size).tolist())


def collect_by_key(key: str, keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Group by key and collect each column's values into lists. One row per key reduces shuffle overhead."""
    order = np.argsort(keys, kind="stable")
    offsets = group_offsets(keys[order])
    list_columns = {
        name: ragged_to_list(values[order], offsets) for name, values in columns.items()
    }
    return {key: keys[order[offsets[:-1]]], **list_columns}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span. Spans must be non-empty."""
    words = sliding_uint64(data)
    hashes = (
        mix64(words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_word_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_word_counts)
        byte_offsets = 8 * concat_ranges(1, tail_word_counts)
        tail_words = (
            words[starts[span_indices] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_words) + byte_offsets.astype(np.uint64)),
            lengths_to_offsets(tail_word_counts)[:-1],
        )
    return hashes


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along the edges ``(left, right)`` using union-find.

    Returns the smallest index in each node's connected component.
    """
    roots = roots.copy()
    while True:
        needs_merge = roots[left] != roots[right]
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        if len(left) == 0:
            return roots
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
