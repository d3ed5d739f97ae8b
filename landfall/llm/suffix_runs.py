"""Sorted suffix runs: front coding for the shuffle, and an LCP-aware merge that avoids repeated byte comparisons.

LCP stands for longest common prefix. Suffixes are truncated to a fixed width, since longer matches need not be
distinguished, and zero-padded. See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", IPDPS 2020.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Per suffix: its location (doc_id, start), its length (ahead), the length of its preceding context (behind), and its
# LCP with the previous suffix in the run (shared). Lengths are in bytes.
ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i8"),
        ("ahead", "<i2"),
        ("behind", "<i2"),
        ("shared", "<i2"),
    ]
)
_HEADER_FORMAT = "<qq"
_EXHAUSTED = (-1, b"")


class SortedRun(NamedTuple):
    """A deserialised run: its entries, the front-coded suffix tails, and each suffix's preceding bytes in reverse."""

    entries: np.ndarray
    ends: bytes
    contexts: np.ndarray

    def suffixes(self, width: int) -> Iterator[tuple[int, bytes]]:
        """Yield ``(lcp, suffix)`` pairs, where ``lcp`` is the prefix length shared with the previous suffix."""
        suffix, offset, tails = b"", 0, self.ends
        for lcp, length in zip(
            self.entries["shared"].tolist(), self.entries["ahead"].tolist()
        ):
            stop = offset + length - lcp if length > lcp else offset
            suffix = (suffix[:lcp] + tails[offset:stop]).ljust(width, b"\0")
            offset = stop
            yield lcp, suffix


def to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that sort and compare bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def encode_run(
    entries: np.ndarray, suffixes: np.ndarray, contexts: np.ndarray
) -> bytes:
    """Front-code and compress sorted suffixes (one per row), omitting the prefix shared with the previous row."""
    entries = entries.copy()
    entries["shared"] = common_prefix_lengths(suffixes)
    positions = np.arange(suffixes.shape[1], dtype=np.int16)
    tails = suffixes[
        (positions >= entries["shared"][:, None])
        & (positions < entries["ahead"][:, None])
    ]
    contexts = contexts[positions[: contexts.shape[1]] < entries["behind"][:, None]]
    parts = [
        struct.pack(_HEADER_FORMAT, len(entries), len(tails)),
        entries.tobytes(),
        tails.tobytes(),
        contexts.tobytes(),
    ]
    return zstandard.compress(b"".join(parts), 1)


def decode_run(encoded: bytes) -> SortedRun:
    """Deserialise the output of ``encode_run``. The front coding is decoded lazily during the merge."""
    payload = zstandard.decompress(encoded)
    num_entries, tail_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
    entries = np.frombuffer(
        payload, ENTRY_DTYPE, num_entries, struct.calcsize(_HEADER_FORMAT)
    )
    offset = struct.calcsize(_HEADER_FORMAT) + entries.nbytes
    return SortedRun(
        entries,
        payload[offset : offset + tail_bytes],
        np.frombuffer(payload, np.uint8, offset=offset + tail_bytes),
    )


def _compare_from(known: int, one: bytes, other: bytes) -> tuple[int, bool]:
    """Return the LCP length and whether ``other`` sorts first, for suffixes sharing at least ``known`` bytes."""
    left = int.from_bytes(one[known:])
    right = int.from_bytes(other[known:])
    return len(one) - ((left ^ right).bit_length() + 7 >> 3), right < left


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree. Return each suffix's run index and LCP with its predecessor, in order.

    Each node stores the loser of its comparison and that loser's LCP with the winner. The next suffix of the winning
    run carries its LCP with the same winner. The suffix with the longer LCP sorts first, so bytes are compared only on
    a tie, and then only past the common prefix.
    """
    num_runs = len(runs)
    first_items = [next(run, _EXHAUSTED) for run in runs]
    heads = [suffix for _, suffix in first_items]
    losers = [-1] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = run + num_runs >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run < 0:
                # While the tree is being built, the first run to reach an empty node is stored there.
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                loser_lcps[node], other_wins = _compare_from(
                    lcp, heads[run], heads[other_run]
                )
                if other_wins:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = 0, -1
    for run, (first_lcp, _) in enumerate(first_items):
        winner, lcp = sift_up(run, first_lcp)
    run_indices, lcps = [], []
    while lcp >= 0:
        run_indices.append(winner)
        lcps.append(lcp)
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner, lcp)
    return run_indices, lcps
