"""Encodes and decodes text with a SentencePiece BPE vocabulary.

Normalised text is first split into characters. A priority queue holds every adjacent pair that forms a piece, and the
highest-scoring pair is merged first, with ties going to the leftmost. A merge cannot span two bytes that are never
adjacent in any piece, so texts are split into chunks at those boundaries and each worker encodes a distinct chunk once.

User-defined symbols are matched atomically, longest first, and are never merged. Out-of-vocabulary characters fall back
to byte pieces. If the vocabulary has no byte pieces, each run of such characters becomes a single unknown id.

The sentencepiece library loads the model file and normalises the texts. It also validates every batch: it must return
the same ids for each newly encoded chunk, and the same ids and decoded output for the batch's first full text. A
vocabulary that is not purely merge-based therefore raises an error instead of producing incorrect ids.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from landfall.llm.arrays import (
    RaggedArray,
    ArrowArray,
    ragged_to_list,
    binary_to_ragged,
    list_to_ragged,
    lengths_to_offsets,
    iter_row_ranges,
)
from landfall.llm.chunks import CachedChunkEncoder, select_token_dtype
from landfall.llm.piece_types import user_defined_symbols
from landfall.llm.stages import (
    ResultBatches,
    map_batches,
    map_texts,
    repartition_if_small,
    cache_per_worker,
)
from landfall.session import pickle_module_by_value
from landfall.tasks import Batches

pickle_module_by_value(__name__)

# The whitespace marker used in pieces.
SPACE = "▁"
# A serialised normalizer_spec with no character map, dummy prefix or whitespace trimming. Under protobuf merge
# semantics, appending it to a model overrides the model's own spec.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_SLICE_BYTES = 2 << 20
_SLICE_IDS = 1 << 20
_CHUNKS_PER_CHECK = 2048


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's output."""


def merge_symbols(text: str, priorities: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to ``text``, lowest priority value first, and return the symbols once no merge applies."""
    get_priority, end = priorities.get, len(text)
    # Each symbol is stored at the index of its first character, so the next symbol is at that index plus its length.
    symbols = list(text)
    prev_start = list(range(-1, end))
    pairs = map(str.__add__, text, text[1:])
    heap = [
        (priority, left, pair)
        for left, pair in enumerate(pairs)
        if (priority := get_priority(pair)) is not None
    ]
    heapify(heap)
    while heap:
        _, left, merged = heappop(heap)
        right = left + len(symbols[left])
        next_start = left + len(merged)
        if not left < right < next_start or right + len(symbols[right]) != next_start:
            continue
        symbols[left], symbols[right], prev_start[next_start] = merged, "", left
        if (
            left
            and (priority := get_priority(pair := symbols[prev_start[left]] + merged))
            is not None
        ):
            heappush(heap, (priority, prev_start[left], pair))
        if (
            next_start < end
            and (priority := get_priority(pair := merged + symbols[next_start]))
            is not None
        ):
            heappush(heap, (priority, left, pair))
    return list(filter(None, symbols))


def _collapse_token_runs(
    token_id: int, ids: np.ndarray, offsets: np.ndarray
) -> RaggedArray:
    """Collapse consecutive occurrences of ``token_id`` within each row into one."""
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == token_id) & (ids[:-1] == token_id)
    is_repeat[offsets] = False
    keep_indices = np.flatnonzero(~is_repeat[:-1])
    return ids[keep_indices], np.searchsorted(keep_indices, offsets)


class PieceModel:
    """A BPE tokeniser built from a serialised SentencePiece model."""

    def __init__(self, source: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=source)
        self._verbatim = SentencePieceProcessor(model_proto=source + _NO_NORMALISATION)
        pieces = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.get_piece_size())
        ]
        self._ids = {}
        self._byte_ids = {}
        token_bytes = [b""] * len(pieces)
        for token_id, piece in enumerate(pieces):
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)], token_bytes[token_id] = (
                    token_id,
                    bytes.fromhex(piece[3:-1]),
                )
            elif processor.is_unknown(token_id):
                token_bytes[token_id] = processor.decode([token_id]).encode()
            elif not processor.is_control(token_id):
                self._ids[piece], token_bytes[token_id] = (
                    token_id,
                    piece.replace(SPACE, " ").encode(),
                )
        user_symbols = sorted(user_defined_symbols(source), key=len, reverse=True)
        self._whole_symbol = (
            re.compile(f"({'|'.join(map(re.escape, user_symbols))})")
            if user_symbols
            else None
        )
        self._priorities = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._chunks = CachedChunkEncoder(
            self._encode_chunks, select_token_dtype(len(pieces))
        )

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False

        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._trims = processor.normalize("a ") == processor.normalize("a")
        strips_leading_space = self._trims or processor.normalize("a").startswith(SPACE)
        self._sheds_space = [
            strips_leading_space and piece.startswith(SPACE) for piece in pieces
        ]

    def _symbols(self, chunk: str) -> list[str]:
        if not self._whole_symbol:
            return merge_symbols(chunk, self._priorities)
        symbols = []
        for i, part in enumerate(self._whole_symbol.split(chunk)):
            symbols += [part] if i % 2 else merge_symbols(part, self._priorities)
        return symbols

    def _merge(self, chunk: str) -> list[int]:
        ids = []
        for symbol in self._symbols(chunk):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_CHECK):
            batch = chunks[start : start + _CHUNKS_PER_CHECK]
            encoded = list(map(self._merge, batch))
            if encoded != self._verbatim.encode(batch, num_threads=1):
                raise LibraryMismatchError(
                    "merging by score does not give this vocabulary's ids"
                )
            ids.extend(chain.from_iterable(encoded))
            lengths.extend(map(len, encoded))
        return np.array(ids), lengths_to_offsets(np.array(lengths))

    def encode(self, texts: ArrowArray) -> RaggedArray:
        """Encode one or more texts as a ragged array of token ids. A null text produces no ids."""
        texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data, offsets = binary_to_ragged(
            pa.array(map(self._library.normalize, texts), pa.large_binary())
        )
        can_split = self._may_cut.reshape(-1)[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        ids, offsets = self._chunks.encode(data, offsets, can_split)
        if not self._byte_ids:
            ids, offsets = _collapse_token_runs(self._library.unk_id(), ids, offsets)
        if ids[: offsets[1]].tolist() != self._library.encode(texts[0]):
            raise LibraryMismatchError(
                "the ids of a text's chunks are not those of the whole text"
            )
        return ids, offsets

    def _text_start(
        self, ids: np.ndarray, byte_offsets: np.ndarray, start: int, stop: int
    ) -> int:
        """Skip the first piece's leading space. If the model trims whitespace, repeat while the output is still empty."""
        while start < stop:
            piece_index = (
                byte_offsets.searchsorted(byte_offsets.dtype.type(start), "right") - 1
            )
            start += self._sheds_space[ids[piece_index]]
            if not self._trims or start < byte_offsets[piece_index + 1]:
                break
        return start

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode one or more rows of token ids. Each invalid UTF-8 byte is replaced with U+FFFD."""
        data, byte_offsets = binary_to_ragged(self._spellings.take(ids))
        content = data.tobytes()
        starts = byte_offsets[offsets]
        # Control pieces decode to nothing, but the bytes on either side must not combine into one character.
        control_offsets = byte_offsets[
            np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
        ]
        texts = []
        for start, stop in pairwise(starts.tolist()):
            start = self._text_start(ids, byte_offsets, start, stop)
            splits = (
                control_offsets[
                    slice(*np.searchsorted(control_offsets, (start, stop)))
                ].tolist()
                if len(control_offsets)
                else []
            )
            texts.append(
                "".join(
                    _decode_utf8(content[lo:hi])
                    for lo, hi in pairwise([start, *splits, stop])
                )
            )
        if texts[0] != self._library.decode(ids[: offsets[1]].tolist()):
            raise LibraryMismatchError(
                "the pieces of a text do not spell what the library decodes"
            )
        return texts


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )


def encode_texts(
    docs: DataFrame, model_path: str | Path, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without BOS or EOS tokens.

    If ``decode`` is set, the same pass adds a ``decoded`` column with the round-tripped text. Null text is treated as
    empty, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, regardless of ``doc_id``. Other
    columns are ignored.
    """
    get_model = cache_per_worker(
        docs.sparkSession, Path(model_path).read_bytes(), PieceModel
    )

    def encode_batch(rows: pa.RecordBatch) -> dict:
        ids, offsets = get_model().encode(rows["text"])
        encoded = {"doc_id": rows["doc_id"], "ids": ragged_to_list(ids, offsets)}
        return (
            {**encoded, "decoded": get_model().decode(ids, offsets)}
            if decode
            else encoded
        )

    texts_df = repartition_if_small(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )
    return map_texts(
        texts_df,
        encode_batch,
        "doc_id long, ids array<int>" + ", decoded string" * decode,
        _SLICE_BYTES,
    )


def decode_ids(rows: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    Null ids are skipped, and an out-of-vocabulary id raises an error. Other columns are ignored.
    """
    get_model = cache_per_worker(
        rows.sparkSession, Path(model_path).read_bytes(), PieceModel
    )

    def decode_batches(batches: Batches) -> ResultBatches:
        for batch in batches:
            ids, offsets = list_to_ragged(batch["ids"])
            for start, stop in iter_row_ranges(offsets, _SLICE_IDS):
                ragged_slice = (
                    ids[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1] - offsets[start],
                )
                yield {
                    "doc_id": batch["doc_id"][start:stop],
                    "text": get_model().decode(*ragged_slice),
                }

    return map_batches(
        rows.select("doc_id", array_compact("ids").alias("ids")),
        decode_batches,
        "doc_id long, text string",
    )
