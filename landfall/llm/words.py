"""Vectorised word splitting and shingling for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    ArrowArray,
    binary_to_ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the control characters from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_words(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, lengths and per-text word offsets. A word is a run of ``in_word`` bytes within one text."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Return each row's distinct values in ascending order. ``values`` is sorted in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def shingle_sets(texts: ArrowArray, size: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's distinct shingles of ``size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``size`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    data, offsets = binary_to_ragged(pc.ascii_lower(texts))
    starts, lengths, word_offsets = find_words(~is_white_space(data), offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that shingles do not cross into the next one.
    padded_offsets = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(padded_offsets[-1] + size - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = mix64(
        hash_spans(data, starts, lengths)
    )
    hashes = padded[: padded_offsets[-1]]
    for shift in range(1, size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[shift : padded_offsets[-1] + shift]
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    return distinct_per_row(
        mix64(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )
