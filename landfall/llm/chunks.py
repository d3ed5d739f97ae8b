"""Caches tokenisation per distinct text chunk. A chunk is roughly a word, split at boundaries no token can span."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    RaggedArray,
    ragged_to_binary,
    binary_to_ragged,
    hash_spans,
)
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A worker clears its chunk cache once it exceeds this size.
MAX_CACHE_BYTES = 80 << 20


class CachedChunkEncoder:
    """Caches the token ids that ``encode`` returns for each chunk. Cache state never affects the result."""

    def __init__(
        self, encode: Callable[[list[str]], RaggedArray], id_type: np.dtype
    ) -> None:
        self._encode, self._id_type = encode, id_type
        self._forget()

    def _forget(self) -> None:
        self._chunks = self._ids = pa.array([], pa.large_binary())
        # Chunk hashes in ascending order, and the cache index for each hash.
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _entries_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and inserting any cache misses."""
        data, offsets = binary_to_ragged(distinct_chunks)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_idx = np.zeros(len(distinct_chunks), np.int32)
        is_cached = np.zeros(len(distinct_chunks), bool)
        if len(self._entries):
            cache_idx[order] = self._entries[
                np.minimum(positions, len(self._entries) - 1)
            ]
            is_cached = pc.equal(
                self._chunks.take(cache_idx), distinct_chunks
            ).to_numpy(zero_copy_only=False)
        misses = order[~is_cached[order]]
        positions = positions[~is_cached[order]]
        if len(misses):
            chunks = distinct_chunks.take(misses)
            ids, id_offsets = self._encode(
                chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
            cache_idx[misses] = np.arange(len(misses)) + len(self._chunks)
            self._chunks = pa.concat_arrays([self._chunks, chunks])
            self._ids = pa.concat_arrays(
                [self._ids, ragged_to_binary(ids.astype(self._id_type), id_offsets)]
            )
            self._hashes = np.insert(self._hashes, positions, hashes[misses])
            self._entries = np.insert(self._entries, positions, cache_idx[misses])
        return cache_idx

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> RaggedArray:
        """Tokenise concatenated texts. ``split_mask[i]`` allows a split between bytes ``i`` and ``i + 1``."""
        if len(data) == 0:
            return np.zeros(0, self._id_type), np.zeros_like(offsets)
        if (
            self._chunks.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._entries.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        is_boundary = np.concatenate([[True], split_mask, [True]])
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = ragged_to_binary(data, chunk_offsets).dictionary_encode()
        cache_idx = self._entries_of(chunks.dictionary)
        ids, id_offsets = binary_to_ragged(
            self._ids.take(cache_idx).take(chunks.indices)
        )
        return (
            ids.view(self._id_type),
            id_offsets[np.searchsorted(chunk_offsets, offsets)]
            // self._id_type.itemsize,
        )


def select_token_dtype(vocabulary_size: int) -> np.dtype:
    """Return little-endian uint16 if it can hold every token id, otherwise little-endian uint32."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
