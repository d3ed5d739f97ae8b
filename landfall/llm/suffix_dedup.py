"""Deduplicates substrings with a distributed merge sort of suffixes.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs earlier: in a document with a smaller id, or
earlier in the same document. The result is exact. Hashes only decide which suffixes are sorted and where.

1. Hash-partition the documents into blocks and find their anchored suffixes (see ``anchors``), about one per 35 bytes.
2. Count the suffixes by prefix fingerprint. Suffixes with a unique prefix are excluded from the sort.
3. Sort the remaining suffixes in each block, resolve local duplicates, and emit a front-coded run for every bucket.
   Suffixes with the same prefix go to the same bucket. For skewed prefixes, each window is sorted as a separate suffix
   instead, which spreads the load across all buckets.
4. Merge each bucket's runs with a loser tree, and derive the duplicate windows from longest common prefix (LCP) lengths.
5. Shuffle the duplicate spans back to their blocks and remove them.

The texts are shuffled once, and steps 1, 3 and 5 reuse that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from landfall.llm.anchors import find_anchored_spans, seed_length, split_into_windows
from landfall.llm.arrays import (
    ragged_to_binary,
    ragged_to_list,
    binary_to_ragged,
    group_offsets,
    list_to_ragged,
    lengths_to_offsets,
    collect_by_key,
)
from landfall.llm.stages import ResultBatches, map_cogroups, map_groups
from landfall.llm.suffix_runs import (
    ENTRY_DTYPE,
    to_byte_strings,
    merge_runs,
    decode_run,
    common_prefix_lengths,
    encode_run,
)
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Target text size per block. The number of buckets equals the number of blocks.
BLOCK_BYTES = 8 << 20
_MIN_BLOCK_BYTES = 1 << 19
# Skew threshold: the maximum number of suffixes with the same prefix sent to one bucket.
MAX_ALIKE = 1 << 16

_SPANS_SCHEMA = "block int, starts array<long>, stops array<long>"
_DEDUP_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
)

Spans = tuple[np.ndarray, np.ndarray]


class _TextBlock:
    """A block's rows in precedence order, with their texts concatenated."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = self.rows["block"][0].as_py()
        self.data, self.offsets = binary_to_ragged(self.rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def unite(self, starts: np.ndarray, stops: np.ndarray) -> Spans:
        """Merge overlapping or adjacent spans within each text and return them in sorted order."""
        order = np.argsort(starts)
        starts = starts[order]
        stops = np.maximum.accumulate(stops[order])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
            np.diff(self.row_at(starts)) > 0
        )
        return starts[is_boundary[:-1]], stops[is_boundary[1:]]


@dataclass(frozen=True)
class _SuffixSorter:
    """The stages of the distributed suffix sort for windows of ``width`` bytes."""

    width: int
    buckets: int

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.width - seed_length(self.width)

    def fingerprints(self, rows: pa.Table) -> ResultBatches:
        block = _TextBlock(rows)
        for spans in find_anchored_spans(block.data, block.offsets, self.width):
            distinct, counts = np.unique(spans["fingerprint"], return_counts=True)
            bucketed = collect_by_key(
                "bucket", distinct % self.buckets, fingerprints=distinct, counts=counts
            )
            yield {**bucketed, "block": block.number}

    def repeated_fingerprints(self, bucket: pa.Table) -> ResultBatches:
        fingerprints, offsets = list_to_ragged(bucket["fingerprints"])
        codes = pd.factorize(fingerprints)[0]
        totals = np.bincount(codes, list_to_ragged(bucket["counts"])[0])[codes]
        blocks = np.repeat(bucket["block"].to_numpy(), np.diff(offsets))
        is_repeat = totals > 1
        yield collect_by_key(
            "block",
            blocks[is_repeat],
            fingerprints=fingerprints[is_repeat],
            crowded=totals[is_repeat] > MAX_ALIKE,
        )

    def runs(self, rows: pa.Table, repeated: pa.Table) -> ResultBatches:
        """Yield the block's sorted runs and the duplicate spans that can be detected within the block alone."""
        if repeated.num_rows == 0:
            return
        block = _TextBlock(rows)
        fingerprints = list_to_ragged(repeated["fingerprints"])[0]
        skewed_fingerprints = fingerprints[list_to_ragged(repeated["crowded"])[0]]
        window_view = sliding_window_view(
            np.pad(block.data, (self.reach, self.width)), self.reach + self.width
        )
        for spans in find_anchored_spans(block.data, block.offsets, self.width):
            spans = spans[pd.Index(spans["fingerprint"]).isin(fingerprints)]
            yield from self._sorted_runs(block, window_view, spans, skewed_fingerprints)

    def _sorted_runs(
        self,
        block: _TextBlock,
        window_view: np.ndarray,
        spans: np.ndarray,
        crowded: np.ndarray,
    ) -> ResultBatches:
        entries = np.zeros(len(spans), ENTRY_DTYPE)
        entries["start"] = anchors = spans["anchor"]
        entries["ahead"], entries["behind"] = (
            spans["last"] + self.width - anchors,
            anchors - spans["first"],
        )
        entries["doc_id"] = (
            block.rows["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[block.row_at(anchors)]
        )
        text = window_view[anchors]
        column = np.arange(self.width, dtype=np.int16)
        suffixes = text[:, self.reach :] * (column < entries["ahead"][:, None])
        contexts = text[:, self.reach - 1 :: -1] * (
            column[: self.reach] < entries["behind"][:, None]
        )
        extents = np.column_stack([entries["ahead"], entries["behind"]]).view(np.uint8)
        order = np.unique(
            to_byte_strings(np.hstack([suffixes, contexts, extents])), return_index=True
        )[1]

        duplicates = np.delete(spans, order)
        starts, stops = block.unite(
            duplicates["first"], duplicates["last"] + self.width
        )
        local_spans = collect_by_key(
            "block", np.full(len(starts), block.number), starts=starts, stops=stops
        )
        yield {**local_spans, "bucket": block.number}

        is_skewed = np.isin(spans["fingerprint"][order], crowded)
        for windows in split_into_windows(
            block.data, spans[np.sort(order[is_skewed])], self.width
        ):
            yield from self._sorted_runs(block, window_view, windows, crowded[:0])
        order, buckets = order[~is_skewed], spans["fingerprint"] % self.buckets
        order = order[np.argsort(buckets[order], kind="stable")]
        groups = [
            order[start:stop]
            for start, stop in pairwise(group_offsets(buckets[order]).tolist())
        ]
        runs = [
            encode_run(entries[group], suffixes[group], contexts[group])
            for group in groups
        ]
        yield {
            "bucket": [buckets[group[0]] for group in groups],
            "block": block.number,
            "run": runs,
        }

    def repeats(self, bucket: pa.Table) -> ResultBatches:
        """Merge a bucket's runs and yield the spans of windows that duplicate an earlier window."""
        local_spans, bucket = bucket.filter(bucket["run"].is_null()), bucket.filter(
            bucket["run"].is_valid()
        )
        yield {name: local_spans[name] for name in ("block", "starts", "stops")}
        if bucket.num_rows == 0:
            return
        runs = [decode_run(encoded) for encoded in bucket["run"].to_pylist()]
        run_ids, suffix_lcp = map(
            np.array, merge_runs([run.suffixes(self.width) for run in runs])
        )
        merge_order = np.empty_like(run_ids)
        merge_order[np.argsort(run_ids, kind="stable")] = np.arange(len(run_ids))

        entries = np.concatenate([run.entries for run in runs])
        contexts = np.zeros((len(entries), self.reach), np.uint8)
        contexts[np.arange(self.reach) < entries["behind"][:, None]] = np.concatenate(
            [run.contexts for run in runs]
        )
        entries = entries[merge_order]
        blocks = bucket["block"].to_numpy()[run_ids]
        min_offset, max_offset = self._repeated_windows(
            entries, blocks, suffix_lcp, contexts[merge_order]
        )
        # Every window of a suffix contains its anchor, so its duplicate windows form one contiguous span.
        found = max_offset >= 0
        anchors = entries["start"][found]
        yield collect_by_key(
            "block",
            blocks[found],
            starts=anchors - max_offset[found],
            stops=anchors - min_offset[found] + self.width,
        )

    def _repeated_windows(
        self,
        entries: np.ndarray,
        blocks: np.ndarray,
        suffix_lcp: np.ndarray,
        contexts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum offset before each sorted suffix at which a duplicate window starts.

        The maximum is -1 if there is none. Windows that start ``offset`` bytes before their anchors are equal if their
        suffixes share the first ``width - offset`` bytes and their contexts share the first ``offset`` bytes. Each
        condition holds within contiguous ranges of the corresponding sort order.
        """
        context_order = np.argsort(to_byte_strings(contexts))
        context_lcp = common_prefix_lengths(contexts[context_order])
        doc_order = np.lexsort((entries["start"], blocks, entries["doc_id"]))
        context_rank = np.argsort(context_order)[doc_order]
        suffix_lengths = entries["ahead"][doc_order]
        context_lengths = entries["behind"][doc_order]
        min_offset = np.full(len(entries), self.width)
        max_offset = np.full(len(entries), -1)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (context_lengths >= offset) & (suffix_lengths >= self.width - offset)
            )
            suffix_range = np.cumsum(suffix_lcp < self.width - offset)[
                doc_order[candidates]
            ]
            context_range = np.cumsum(context_lcp < offset)[context_rank[candidates]]
            duplicates = doc_order[
                candidates[
                    pd.Index(
                        suffix_range * (len(entries) + 1) + context_range
                    ).duplicated()
                ]
            ]
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )
        return min_offset, max_offset


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Spans:
    """Shrink spans so that they contain only complete UTF-8 characters."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        stops = stops - is_continuation[stops]
    return starts, stops


def _remove_spans(
    rows: pa.Table, spans: pa.Table, whole_characters: bool
) -> ResultBatches:
    block = _TextBlock(rows)
    starts, stops = block.unite(
        list_to_ragged(spans["starts"])[0], list_to_ragged(spans["stops"])[0]
    )
    if whole_characters:
        starts, stops = _align_to_utf8_boundaries(block.data, starts, stops)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, block.offsets)
    text_start = block.offsets[block.row_at(starts)]
    deduped_texts = ragged_to_binary(
        block.data[keep_mask],
        block.offsets - lengths_to_offsets(stops - starts)[span_offsets],
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - text_start, stops - text_start], ["start", "stop"]
    )
    yield {
        **dict(zip(block.rows.column_names, block.rows.columns)),
        "n_bytes": np.diff(block.offsets),
        "removed": ragged_to_list(removed_spans, span_offsets),
        "kept": pc.if_else(block.rows["text"].is_valid(), deduped_texts, None),
    }


def _deduplicate_substrings(
    rows: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    """Deduplicate substrings in ``rows``, replacing ``text`` with the columns of ``_DEDUP_SCHEMA``."""
    if not 24 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 24 to 1000")
    total_bytes = (
        rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        total_bytes // BLOCK_BYTES + 1, min(total_bytes // _MIN_BLOCK_BYTES, 4 * cores)
    )
    blocks_df = rows.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    )
    sorter = _SuffixSorter(min_bytes, num_blocks)

    schema = "bucket int, block int, fingerprints array<long>, counts array<int>"
    counts_df = map_groups(blocks_df, ["block"], sorter.fingerprints, schema)
    schema = "block int, fingerprints array<long>, crowded array<boolean>"
    repeated_df = map_groups(
        counts_df, ["bucket"], sorter.repeated_fingerprints, schema
    )
    runs_df = map_cogroups(
        blocks_df,
        repeated_df,
        ["block"],
        sorter.runs,
        f"bucket int, run binary, {_SPANS_SCHEMA}",
    )
    spans_df = map_groups(runs_df, ["bucket"], sorter.repeats, _SPANS_SCHEMA)
    schema = StructType(
        rows.drop("text").schema.fields + StructType.fromDDL(_DEDUP_SCHEMA).fields
    )
    return map_cogroups(
        blocks_df,
        spans_df,
        ["block"],
        partial(_remove_spans, whole_characters=whole_characters),
        schema,
    )


def find_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans ``(start, stop)`` and the ``kept`` bytes for each row.

    Windows never cross documents, may overlap their earlier occurrence, and are matched against the original input.
    Spans are maximal and may start or end inside a multi-byte character. A null text has zero ``n_bytes`` and a null
    ``kept``. Rows with a null id have the lowest precedence. Rows that share an id are treated as separate documents in
    a deterministic order, so a duplicate row has its text removed. Other columns are ignored.
    """
    input_df = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return _deduplicate_substrings(input_df, min_bytes, whole_characters=False)


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans reported by ``find_duplicate_spans`` from each text, preserving all columns of ``docs``.

    Characters only partly covered by a span are kept. Non-empty documents that become empty are dropped.
    """
    column_indices = {name.lower(): i for i, name in enumerate(docs.columns)}
    renamed_df = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    id_col, text_col = (
        renamed_df.columns[column_indices[name]] for name in ("doc_id", "text")
    )
    input_df = renamed_df.withColumns(
        {"doc_id": col(id_col).cast("long"), "text": col(text_col).cast("binary")}
    )
    deduped_df = _deduplicate_substrings(
        input_df.drop(text_col), min_bytes, whole_characters=True
    ).where("n_bytes = 0 OR length(kept) > 0")
    return (
        deduped_df.withColumn(text_col, col("kept").cast("string"))
        .select(renamed_df.columns)
        .toDF(*docs.columns)
    )
