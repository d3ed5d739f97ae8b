"""Exposes a corpus as a single stream of token ids, ordered by ``doc_id`` and segmented for parallel processing.

Documents are partitioned into *ranges* with equal amounts of text. The bounds come from exact running sums, so they are
deterministic. Texts are tokenised map-side, so only token ids are shuffled, with one task per range. Each task reads
its range in *segments* of whole documents.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from landfall.llm.arrays import (
    RaggedArray,
    ArrowArray,
    ragged_to_binary,
    binary_to_ragged,
    group_offsets,
    lengths_to_offsets,
)
from landfall.llm.chunks import CachedChunkEncoder, select_token_dtype
from landfall.llm.stages import (
    ResultBatches,
    Schema,
    map_batches,
    map_texts,
    repartition_if_small,
    cache_per_worker,
)
from landfall.operators.skew import running_sum, with_running_aggregates
from landfall.session import pickle_module_by_value
from landfall.tasks import Batches
from landfall.workspace import checkpoint_and_measure

pickle_module_by_value(__name__)

# Target text size per range, increased if needed to stay within MAX_RANGES. The range bounds are broadcast.
RANGE_BYTES = 20 << 20
MAX_RANGES = 1 << 19
# A segment holds the documents that start within this many tokens.
SEGMENT_TOKENS = 9 << 19
_SLICE_BYTES = 2 << 20
_SORT_KEY_DTYPE = np.dtype([("key", np.int64), ("tie", np.int64)])
# An optional space, then Latin, Greek or Cyrillic characters that are letters in every version of Unicode.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# A byte-level vocabulary maps each byte to its Latin-1 character. Unprintable bytes map to code points from U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, whose regex splits wherever ``_find_safe_splits`` does."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain_bpe = model.get("type", "BPE") == "BPE" and not any(
        map(
            model.get,
            ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    has_plain_added_tokens = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    return (
        is_byte_level and is_plain_bpe and has_plain_added_tokens and not modifies_text
    )


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries where the byte-level regex splits and both sides tokenise independently."""
    left, right = data[:-1], data[1:]
    # Lead bytes of characters that cannot be whitespace or the start of a special token.
    is_visible = (
        ((right - np.uint8(33) < 94) & (right != ord("<")))
        | (right - np.uint8(0xC3) < 30)
        | (right > 0xE3)
    )
    is_visible[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    # Final bytes of ASCII letters and of lowercase Latin-1 letters up to U+00F6.
    ends_letter = (left | 32) - np.uint8(ord("a")) < 26
    ends_letter[1:] |= (left[:-1] == 0xC3) & (left[1:] - np.uint8(0xA0) < 23)
    splits = ends_letter & (
        (right == ord("."))
        | (right == ord(","))
        | (right == ord("?"))
        | (right == ord("!"))
    )
    # Directly before a visible character, a space joins that character's chunk and a line feed forms its own chunk.
    is_last_line_feed = (left == ord("\n")) & is_visible
    splits |= is_last_line_feed
    splits[:-1] |= (is_last_line_feed | ((left == ord(" ")) & is_visible))[1:]
    return splits


class TextEncoder:
    """Encodes texts with a ``tokenizers`` model, without adding special tokens, truncating or padding.

    Plain byte-level models encode each distinct chunk once and cache the result. Other models encode whole texts.
    """

    def __init__(self, source: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        can_chunk = _is_plain_byte_level(json.loads(source))
        self._chunks = (
            CachedChunkEncoder(self._encode_chunks, select_token_dtype(self.size))
            if can_chunk
            else None
        )

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        """Encode chunks. Plain words need no pre-tokenisation, so they skip it: it costs more than the BPE merges."""
        apply_bpe = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for chunk in chunks:
            if _PLAIN_WORD_PATTERN.fullmatch(chunk):
                ids += [
                    token.id
                    for token in apply_bpe(
                        codecs.charmap_decode(chunk.encode(), None, _BYTE_ALPHABET)[0]
                    )
                ]
            else:
                ids += self.tokenizer.encode(chunk, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids), np.array(offsets)

    def encode(self, texts: ArrowArray) -> RaggedArray:
        """Return the token ids of the texts as a ragged array. Null texts produce no tokens."""
        if self._chunks:
            data, offsets = binary_to_ragged(texts)
            return self._chunks.encode(data, offsets, _find_safe_splits(data, offsets))
        rows = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.array(
            [token for row in rows for token in row], select_token_dtype(self.size)
        )
        return ids, lengths_to_offsets(np.array(list(map(len, rows)), np.int64))


class Segment(NamedTuple):
    """Consecutive documents of one range. Their concatenated ``ids`` begin at token offset ``start`` in the range."""

    range: int
    start: int
    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def _sort_key_columns() -> list[Column]:
    """Return the sort key. A text hash breaks ties, so rows with duplicate or null ids can span several ranges."""
    doc_id = col("doc_id").cast("long")
    tiebreaker = shiftrightunsigned(xxhash64("text"), 2) + when(
        doc_id.isNull(), 1 << 62
    ).otherwise(0)
    return [
        coalesce(doc_id, lit(np.iinfo(np.int64).max)).alias("key"),
        tiebreaker.alias("tie"),
    ]


def _extract_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [rows[name].to_numpy() for name in _SORT_KEY_DTYPE.names]
    ).view(_SORT_KEY_DTYPE)[:, 0]


def _compute_range_bounds(docs: DataFrame) -> np.ndarray:
    """Return the lowest sort key of every range except the first."""
    size = F.sum(coalesce(octet_length("text"), lit(0)) + 16).alias("size")
    sizes, metrics = checkpoint_and_measure(
        docs.groupBy(_sort_key_columns()).agg(size), total=F.sum("size")
    )
    step = max(RANGE_BYTES, (metrics["total"] or 0) // MAX_RANGES + 1)
    with_offsets = with_running_aggregates(
        sizes, [], _SORT_KEY_DTYPE.names, before=running_sum(col("size"))
    )
    is_range_start = expr(
        f"before > 0 AND (before + size) DIV {step} > before DIV {step}"
    )
    return np.sort(_extract_sort_keys(with_offsets.where(is_range_start).toArrow()))


def _iter_segments(batches: Batches, id_type: np.dtype) -> Iterator[Segment]:
    """Yield the segments of one sorted range. Segment boundaries are independent of batch boundaries."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        token_offset = 0
        for batch in batches:
            starts = (
                token_offset + binary_to_ragged(batch["ids"])[1] // id_type.itemsize
            )
            for first, stop in pairwise(
                group_offsets(starts[:-1] // SEGMENT_TOKENS).tolist()
            ):
                yield int(starts[first]), batch.slice(first, stop - first)
            token_offset = starts[-1]

    for _, group in groupby(iter_slices(), lambda item: item[0] // SEGMENT_TOKENS):
        starts, slices = zip(*group)
        docs = pa.Table.from_batches(slices)
        ids, offsets = binary_to_ragged(docs["ids"])
        doc_ids = docs["doc_id"].combine_chunks()
        yield Segment(
            docs["range"][0].as_py(),
            starts[0],
            doc_ids,
            ids.view(id_type),
            offsets // id_type.itemsize,
        )


class TokenStream:
    """A stream of texts encoded with the ``tokenizers`` model in the file ``tokenizer``, each ending in ``end_id``.

    Null texts are treated as empty, and invalid UTF-8 is replaced with U+FFFD. A special token that appears literally
    in a text is encoded as that token, as in the library. Rows with a null id sort last. Rows with duplicate ids remain
    separate documents, in a deterministic order. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, tokenizer: str | Path, end_id: int) -> None:
        if not 0 <= end_id < 1 << 32:
            raise ValueError("end_id must be an unsigned 32-bit integer")
        self._docs = docs.select("doc_id", "text")
        self._source = Path(tokenizer).read_bytes()
        self._end_id = end_id
        self.tokenizer = Tokenizer.from_buffer(self._source)
        self.vocabulary_size = max(*self.tokenizer.get_vocab().values(), end_id) + 1

    def map_ranges(
        self, func: Callable[[Iterator[Segment]], ResultBatches], schema: Schema
    ) -> DataFrame:
        """Apply ``func`` to the ordered segments of each range."""
        spark = self._docs.sparkSession
        end_id = self._end_id
        id_type = select_token_dtype(self.vocabulary_size)
        bounds = spark.sparkContext.broadcast(_compute_range_bounds(self._docs))
        get_encoder = cache_per_worker(spark, self._source, TextEncoder)

        def tokenise(docs: pa.RecordBatch) -> dict:
            ids, offsets = get_encoder().encode(docs["text"])
            terminated_ids = ragged_to_binary(
                np.insert(ids.astype(id_type), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            range_ids = np.searchsorted(bounds.value, _extract_sort_keys(docs), "right")
            return {
                "range": range_ids,
                "doc_id": docs["doc_id"],
                "tie": docs["tie"],
                "ids": terminated_ids,
            }

        texts = repartition_if_small(self._docs).select(
            "doc_id", *_sort_key_columns(), make_valid_utf8("text").alias("text")
        )
        tokens = map_texts(
            texts,
            tokenise,
            "range int, doc_id long, tie long, ids binary",
            _SLICE_BYTES,
        )
        partitioned = tokens.repartitionById(len(bounds.value) + 1, "range")
        iter_segments = partial(_iter_segments, id_type=id_type)
        ordered = partitioned.sortWithinPartitions(asc_nulls_last("doc_id"), "tie")
        return map_batches(
            ordered, lambda batches: func(iter_segments(batches)), schema
        )
