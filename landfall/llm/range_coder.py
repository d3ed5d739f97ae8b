"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. The order-0 model tracks the frequency of every id seen so far. The order-1 and order-2
models each predict the id that recently followed the previous one or two ids, and keep a hit history of their last
three predictions. An id's probability is the weighted sum of the three models, with weights learned from each order's
hit rate under the same histories. Model state is reset for every block, so blocks can be decoded independently.

A block is split into lanes of equal length. The lanes advance in lockstep and share the models, but each has its own
range coder, so a single array operation codes thousands of ids.

Block layout (all little-endian):

    magic "LFT1", vocabulary size (u32), lane count (u32), id count (u64), CRC-32 of the ids as u32 (u32)
    number of code words in each lane (u32 each)
    code words, in lane order (u32 each)
    CRC-32 of all preceding bytes (u32)
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_VOCABULARY = 1 << 19
_MAGIC = b"LFT1"
_HEADER_FORMAT = "<4sIIQI"
_MAX_LANES, _LEAST_STEPS = 8192, 512
# Order-0 frequencies sum to 2**20 and the weights to 2**10, so probabilities have 30 bits of precision.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_PRECISION = _FREQUENCY_BITS + _WEIGHT_BITS
_ORDER_2_SLOTS = 1 << 18
# Frequencies and weights are recomputed after 1, 2, 4, ... steps, and then at this interval.
_REFRESH_STEPS = 128
_WORD = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block fails magic number or checksum validation."""


class _MixtureModel:
    """Distribution of each lane's next id, stored as integers so that the encoder and decoder agree on every platform.

    In two-row arrays, the rows correspond to orders 1 and 2.
    """

    def __init__(self, vocabulary: int, lanes: int) -> None:
        # Per context: the predicted next id and a 3-bit hit history of the last three predictions.
        self._table = np.zeros(_ORDER_2_SLOTS + vocabulary, np.int32)
        self._slots = np.zeros((2, lanes), np.int64)
        self._counts = np.zeros(vocabulary, np.int64)
        # Hit counts (neither, order 1, order 2, both), indexed by both hit histories and whether the predictions agree.
        self._outcomes = np.zeros(128 * 4, np.int64)
        self._uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self._last = np.zeros(lanes, np.int32)
        self._steps = 0
        self._renew()
        self._predict(self._last)

    def _renew(self) -> None:
        for totals, pending in zip(
            (self._counts, self._outcomes), zip(*self._uncounted)
        ):
            totals += np.bincount(np.concatenate(pending), minlength=len(totals))
        self._uncounted.clear()

        total = 1 << _FREQUENCY_BITS
        counts = 32 * self._counts + 1
        self._frequency = (1 + counts * (total - len(counts)) // counts.sum()).astype(
            np.int32
        )
        self._frequency[counts.argmax()] += total - self._frequency.sum()
        self._below = np.cumsum(self._frequency, dtype=np.int32) - self._frequency
        self._id_at: np.ndarray | None = None

        misses, order1_hits, order2_hits, joint_hits = self._outcomes.reshape(-1, 4).T
        scores = np.stack(
            [
                2 * misses + 4,
                2 * order1_hits + joint_hits + 1,
                2 * order2_hits + joint_hits + 1,
            ]
        )
        weights = scores[1:] * ((1 << _WEIGHT_BITS) - 1) // scores.sum(axis=0)
        self._masses_by_state = (weights << _FREQUENCY_BITS).astype(np.int32)

    def _predict(self, last_ids: np.ndarray) -> None:
        self._slots[0], self._slots[1] = last_ids + _ORDER_2_SLOTS, (
            self._last * 40_503 + last_ids
        ) & (_ORDER_2_SLOTS - 1)
        entries = self._table.take(self._slots)
        self._last, self._guesses, self._records = last_ids, entries >> 3, entries & 7
        predictions_agree = (self._guesses[0] == self._guesses[1]).astype(np.int32)
        self._state = self._records[0] + 8 * self._records[1] + 64 * predictions_agree
        self._masses = self._masses_by_state.take(self._state, axis=1)
        self._weight = (1 << _PRECISION) - self._masses[0] - self._masses[
            1
        ] >> _FREQUENCY_BITS

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracting the probability mass of the two predictions reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(ids, self._frequency)
        offsets = points - self._weight * self._below.take(self._guesses)
        is_order1_first = self._guesses[0] <= self._guesses[1]
        offsets[0] -= self._masses[1] * ~is_order1_first
        offsets[1] -= self._masses[0] * is_order1_first
        preceding_mass = np.minimum(np.maximum(offsets, 0), self._masses)
        return self._id_at.take(
            ((points - preceding_mass[0] - preceding_mass[1]) / self._weight).astype(
                np.int64
            )
        ).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each of ``ids``, and update the models for the next step."""
        indices = ids.astype(np.int64)
        errors = ids - self._guesses
        hits = (errors == 0).astype(np.int32)
        preceding_mass = self._masses * (errors > 0)
        hit_mass = self._masses * hits
        start = (
            self._weight * self._below.take(indices)
            + preceding_mass[0]
            + preceding_mass[1]
        )
        size = self._weight * self._frequency.take(indices) + hit_mass[0] + hit_mass[1]

        # Replace predictions with no recent hits. If lanes share a context, the last lane overwrites the others.
        predictions = self._guesses + errors * (self._records == 0)
        self._table[self._slots] = 8 * predictions + 4 * hits + (self._records >> 1)
        self._uncounted.append((indices, 4 * self._state + hits[0] + 2 * hits[1]))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._renew()
        self._predict(ids)
        return start.astype(np.uint64), size.astype(np.uint64)


class _RangeEncoders:
    """One range encoder per lane, each with a 64-bit range that is renormalised by emitting 32 bits at a time."""

    def __init__(self, lanes: int, steps: int) -> None:
        self._words = np.zeros((lanes, steps + 1), "<u4")
        self._flat = self._words.reshape(-1)
        self._next = np.arange(lanes) * (steps + 1)
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, 2**64 - 1, np.uint64)

    def _raise(self, increment: np.ndarray) -> None:
        self._low += increment
        carry_positions = self._next[np.flatnonzero(self._low < increment)]
        while len(carry_positions):
            carry_positions -= 1
            self._flat[carry_positions] += 1
            carry_positions = carry_positions[self._flat[carry_positions] == 0]

    def _shed(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._next[lanes]
        self._flat[positions], self._low[lanes], self._next[lanes] = (
            low >> 32,
            low << 32,
            positions + 1,
        )
        self._range[lanes] <<= 32

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        scale = self._range >> _PRECISION
        self._raise(scale * start)
        self._range = scale * size
        self._shed(np.flatnonzero(self._range < _WORD))

    def finish(self) -> bytes:
        """Flush the encoders and return the lane lengths followed by the code words.

        Each lane's last word, padded with zeros, falls within its final range.
        """
        lanes, capacity = self._words.shape
        self._raise(np.full(lanes, _WORD - 1))
        self._shed(np.arange(lanes))
        lengths = self._next - np.arange(lanes) * capacity
        return (
            lengths.astype("<u4").tobytes()
            + self._words[np.arange(capacity) < lengths[:, None]].tobytes()
        )


class _RangeDecoders:
    """One range decoder per lane. Mirrors the ranges of ``_RangeEncoders`` and tracks the code value's offset in each."""

    def __init__(self, payload: np.ndarray, lanes: int) -> None:
        ends = np.cumsum(payload[:lanes], dtype=np.int64)
        self._words = np.insert(payload[lanes:], ends, 0)
        starts = ends - payload[:lanes] + np.arange(lanes)
        self._value = (
            self._words[starts].astype(np.uint64) << 32 | self._words[starts + 1]
        )
        self._next = starts + 2
        self._range = np.full(lanes, 2**64 - 1, np.uint64)

    def points(self) -> np.ndarray:
        return (self._value // (self._range >> _PRECISION)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        scale = self._range >> _PRECISION
        self._value -= scale * start
        self._range = scale * size
        lanes = np.flatnonzero(self._range < _WORD)
        positions = self._next[lanes]
        self._value[lanes], self._next[lanes] = (
            self._value[lanes] << 32 | self._words[positions],
            positions + 1,
        )
        self._range[lanes] <<= 32


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ``ids`` as a block. Every id must be in ``[0, vocabulary)``."""
    if not ids.max(initial=0) < vocabulary <= MAX_VOCABULARY or ids.min(initial=0) < 0:
        raise ValueError(
            f"ids must lie within the vocabulary, which can have {MAX_VOCABULARY} at most"
        )
    lanes = min(len(ids) // _LEAST_STEPS + 1, _MAX_LANES)
    ids_by_step = np.pad(ids, (0, -len(ids) % lanes)).reshape(lanes, -1).T.copy()
    model = _MixtureModel(vocabulary, lanes)
    encoders = _RangeEncoders(lanes, len(ids_by_step))
    for step_ids in ids_by_step:
        encoders.narrow(*model.advance(step_ids.astype(np.int32)))
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        vocabulary,
        lanes,
        len(ids),
        zlib.crc32(ids.astype("<u4")),
    )
    content = header + encoders.finish()
    return content + zlib.crc32(content).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian unsigned 32-bit ids. Raise ``CorruptBlockError`` on a checksum mismatch."""
    content = memoryview(block)[:-4]
    if content[:4] != _MAGIC or zlib.crc32(content) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("the bytes of a token block do not match its checksum")
    _, vocabulary, lanes, count, checksum = struct.unpack_from(_HEADER_FORMAT, content)
    model = _MixtureModel(vocabulary, lanes)
    decoders = _RangeDecoders(
        np.frombuffer(content[struct.calcsize(_HEADER_FORMAT) :], "<u4"), lanes
    )
    ids_by_step = np.empty((-(-count // lanes), lanes), "<u4")
    for step_ids in ids_by_step:
        step_ids[:] = ids = model.locate(decoders.points())
        decoders.narrow(*model.advance(ids))
    ids = ids_by_step.T.ravel()[:count]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids
