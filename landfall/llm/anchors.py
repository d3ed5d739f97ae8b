"""Select a subset of suffixes sufficient to find every duplicate window in a text.

Each window of ``width`` bytes has an *anchor*: the start position of its minimizer, the seed (k-gram) with the smallest
hash (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). The anchor depends only on the window's content, so
identical windows are anchored at the same offset. Consecutive windows usually share an anchor, and form a *span*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    iter_row_ranges,
    concat_ranges,
)
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Windows ``first`` through ``last`` share ``anchor``, and ``fingerprint`` is the hash of the seed at that position.
SPAN_DTYPE = np.dtype(
    [("first", "i8"), ("last", "i8"), ("anchor", "i8"), ("fingerprint", "i8")]
)
# Approximate number of spans per batch.
BATCH_STRETCHES = 1 << 18
# Windows are scanned in slices that fit in the CPU cache. Positions within a slice are stored in the _POSITION_MASK bits.
_SLICE_SIZE = 1 << 14
_POSITION_MASK = np.uint64(0xFFFF)


def seed_length(width: int) -> int:
    """Return the seed length for ``width``. Longer seeds give fewer chance matches; shorter ones give fewer anchors."""
    return 1 << (width // 3).bit_length() - 1


def _seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    hashes = sliding_uint64(data)[: len(data) - 7] * GOLDEN_RATIO_64
    hashed_bytes = 8
    while hashed_bytes < seed:
        hashes = (
            (hashes[:-hashed_bytes] ^ (hashes[:-hashed_bytes] >> 29))
            + hashes[hashed_bytes:]
        ) * GOLDEN_RATIO_64
        hashed_bytes *= 2
    return hashes


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield batches of spans in text order. Each window contained in a single document belongs to exactly one span."""
    seed = seed_length(width)
    # Spans are also split where windows start or stop crossing a document boundary.
    doc_boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
    positions = np.arange(_SLICE_SIZE + width, dtype=np.uint64)
    num_windows = len(data) - width + 1
    batch = []
    num_spans = 0
    for start in range(0, num_windows, _SLICE_SIZE):
        hashes = _seed_hashes(data[start : start + _SLICE_SIZE + width - 1], seed)
        minimizers = _sliding_min(
            hashes & ~_POSITION_MASK | positions[: len(hashes)], width - seed + 1
        )
        is_span_start = np.ones(len(minimizers) + 1, bool)
        is_span_start[1:-1] = minimizers[1:] != minimizers[:-1]
        is_span_start[
            doc_boundaries[
                slice(
                    *np.searchsorted(doc_boundaries, (start, start + len(minimizers)))
                )
            ]
            - start
        ] = True
        span_offsets = np.flatnonzero(is_span_start)
        anchor = (minimizers[span_offsets[:-1]] & _POSITION_MASK).view(np.int64)
        batch.append(
            (
                span_offsets[:-1] + start,
                span_offsets[1:] + start - 1,
                anchor + start,
                hashes[anchor],
            )
        )
        num_spans += len(anchor)
        if num_spans >= BATCH_STRETCHES or start + _SLICE_SIZE >= num_windows:
            first, last, anchor, seed_hashes = map(np.concatenate, zip(*batch))
            is_within_doc = (
                first + width <= offsets[np.searchsorted(offsets, first, "right")]
            )
            yield np.rec.fromarrays(
                [first, last, anchor, mix64(seed_hashes).view(np.int64)], SPAN_DTYPE
            ).view(np.ndarray)[is_within_doc]
            batch, num_spans = [], 0


def split_into_windows(
    data: np.ndarray, spans: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Split ``spans`` into batches of single-window spans, each anchored at its start and hashed over its full width."""
    window_counts = spans["last"] - spans["first"] + 1
    for start, stop in iter_row_ranges(
        lengths_to_offsets(window_counts), max(1, BATCH_STRETCHES // 4)
    ):
        first = concat_ranges(spans["first"][start:stop], window_counts[start:stop])
        fingerprints = hash_spans(data, first, np.full(len(first), width)).view(
            np.int64
        )
        yield np.rec.fromarrays([first, first, first, fingerprints], SPAN_DTYPE).view(
            np.ndarray
        )
