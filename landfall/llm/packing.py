"""Pack documents into training sequences in id order, choosing split points by dynamic programming.

The cost of a sequence is its padding plus a split penalty: zero at a document boundary, small at a sentence boundary
and larger within a sentence. The minimum-cost splits are computed exactly for each segment of the token stream (about
four million tokens). Sequences never span segments, which adds about one padding token per ten thousand tokens.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from landfall.llm.arrays import ragged_to_binary
from landfall.llm.stages import ResultBatches
from landfall.llm.token_stream import Segment, TokenStream
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Patterns for tokens that end a sentence when followed by whitespace, and tokens that always end a sentence or line.
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]”’»]*\Z""")
_HARD_BREAK_PATTERN = re.compile(
    r"[\n。\N{FULLWIDTH EXCLAMATION MARK}\N{FULLWIDTH QUESTION MARK}]\Z"
)
_STOP, _BREAK, _BLANK = 1, 2, 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and the penalty for each kind of split, measured in padding tokens."""

    window: int = 1024
    between_sentences: int = 8
    within_sentence: int = 48

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 <= self.between_sentences <= self.within_sentence:
            raise ValueError(
                "expected window >= 1 and 0 <= between_sentences <= within_sentence"
            )


def find_optimal_splits(
    boundaries: Iterable[tuple[int, int]], window: int, default_penalty: int
) -> list[int]:
    """Return the minimum-cost split positions from 0 to the last boundary, at most ``window`` apart.

    ``boundaries`` contains ``(position, penalty)`` pairs in ascending position order. Splitting at any other position
    costs ``default_penalty``, which must be at least as large as every boundary penalty.

    Every sequence occupies a full window, so the best predecessor of a position is the cheapest split in the preceding
    window. A monotonic queue tracks this sliding window minimum, with position and cost both increasing. A non-boundary
    split is only worthwhile if it fills its sequence, so one is tried whenever a split leaves the window.
    """
    queue = deque([(0, 0, None)])

    def push_candidate(predecessor: tuple, position: int, penalty: int) -> None:
        cost = predecessor[0] + window + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, predecessor))

    for position, penalty in boundaries:
        while position - queue[0][1] > window:
            evicted = queue.popleft()
            push_candidate(evicted, evicted[1] + window, default_penalty)
        push_candidate(queue[0], position, penalty)

    splits, node = [], queue[-1]
    while node:
        splits.append(node[1])
        node = node[2]
    return splits[::-1]


def _classify_tokens(stream: TokenStream) -> np.ndarray:
    decoded_tokens = (
        stream.tokenizer.decode([token]) for token in range(stream.vocabulary_size)
    )
    kinds = (
        _STOP * bool(_SENTENCE_END_PATTERN.search(text))
        + _BREAK * bool(_HARD_BREAK_PATTERN.search(text))
        + _BLANK * text[:1].isspace()
        for text in decoded_tokens
    )
    return np.fromiter(kinds, np.uint8)


def _find_boundaries(
    segment: Segment, kinds: np.ndarray, costs: PackingCosts
) -> Iterable[tuple[int, int]]:
    token_flags = kinds[segment.ids]
    is_boundary = token_flags & _BREAK > 0
    is_boundary[:-1] |= (token_flags[:-1] & _STOP > 0) & (token_flags[1:] & _BLANK > 0)
    # Treat the end-of-document token as part of the last sentence.
    is_boundary[np.maximum(segment.offsets[1:] - 2, 0)] = False
    is_boundary[segment.offsets[1:] - 1] = True
    positions = np.flatnonzero(is_boundary) + 1
    penalties = np.full(len(positions), costs.between_sentences)
    penalties[np.searchsorted(positions, segment.offsets[1:])] = 0
    return zip(positions.tolist(), penalties.tolist())


def _pack_range(
    segments: Iterator[Segment], kinds: np.ndarray, costs: PackingCosts
) -> ResultBatches:
    sequence_count = 0
    for segment in segments:
        splits = np.array(
            find_optimal_splits(
                _find_boundaries(segment, kinds, costs),
                costs.window,
                costs.within_sentence,
            )
        )
        piece_offsets = np.union1d(splits, segment.offsets)
        starts = piece_offsets[:-1]
        doc_indices, sequence_indices = (
            np.searchsorted(offsets, starts, "right") - 1
            for offsets in (segment.offsets, splits)
        )
        yield {
            "doc_id": segment.doc_ids.take(doc_indices),
            "start": starts - segment.offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(segment.offsets)[doc_indices],
            "sequence_id": (segment.range << 32) + sequence_count + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": ragged_to_binary(segment.ids.astype("<u4"), piece_offsets),
        }
        sequence_count += len(splits) - 1


def pack_sequences(
    stream: TokenStream, costs: PackingCosts = PackingCosts()
) -> DataFrame:
    """Pack the stream into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece covers ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``, and stores them in
    ``ids`` as little-endian unsigned 32-bit integers. It is placed at ``offset`` in ``sequence_id``. Sequence ids
    increase with document ids, with a gap after each range. Ties in cost go to the later split. See ``TokenStream``
    for how edge-case rows are handled.
    """
    return stream.map_ranges(
        partial(_pack_range, kinds=_classify_tokens(stream), costs=costs), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``window`` and the ``lengths`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )
