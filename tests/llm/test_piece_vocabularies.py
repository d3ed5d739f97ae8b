"""Tests for SentencePiece configurations other than the production one, using hand-serialized synthetic models."""

from __future__ import annotations

import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.piece_types import user_defined_symbols
from landfall.llm.sentence_pieces import PieceModel, encode_texts
from tests.llm.support import EDGE_CASE_TEXTS, sort_rows, table, collect_sorted_rows

NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
MERGES = [
    "ab",
    "▁a",
    "aa",
    "bc",
    "▁ab",
    "abc",
    "▁▁",
    "éa",
    "ca",
    "▁",
    "a",
    "b",
    "c",
    "é",
]
SYMBOLS = ["<x>", "<x>>", "cab", "b.", "▁c", "c" * 200]


def field(field_number: int, payload: bytes) -> bytes:
    length_varint = (
        [len(payload)]
        if len(payload) < 128
        else [len(payload) % 128 + 128, len(payload) // 128]
    )
    return bytes([field_number * 8 + 2, *length_varint]) + payload


def build_model_bytes(
    byte_fallback: bool, symbols: list[str], dummy_prefix: bool, trims: bool
) -> bytes:
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        *((symbol, USER_DEFINED) for symbol in symbols),
    ]
    pieces += [(f"<0x{byte:02X}>", BYTE) for byte in range(256 * byte_fallback)] + [
        (piece, NORMAL) for piece in MERGES
    ]
    piece_fields = (
        field(
            1,
            field(1, text.encode())
            + struct.pack("<BfBB", 0x15, -piece_id, 0x18, piece_type),
        )
        for piece_id, (text, piece_type) in enumerate(pieces)
    )
    trainer_spec = field(2, bytes([0x18, 2, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(piece_fields)
        + trainer_spec
        + field(3, bytes([0x18, dummy_prefix, 0x20, trims]))
    )


@pytest.mark.parametrize(
    "make", list(product([False, True], [[], SYMBOLS], [False, True], [False, True]))
)
def test_bpe_model_variants_match_sentencepiece(make):
    model_bytes = build_model_bytes(*make)
    rng = random.Random(1)
    model = PieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    assert user_defined_symbols(model_bytes) == make[1]

    alphabet = [*"aabbcé  .>?日▁", "<x>"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(1000)
    ] + ["c" * 450]
    ids, offsets = model.encode(pa.array(texts))
    assert [
        ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == reference.encode(texts)

    candidate_ids = [*range(10), *range(reference.get_piece_size())[-20:]]
    rows = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(2000)]
    decoded = model.decode(
        np.array(sum(rows, [])), lengths_to_offsets(np.array(list(map(len, rows))))
    )
    assert decoded == list(map(reference.decode, rows))


def test_encodes_edge_case_texts_without_byte_fallback(spark, tmp_path):
    path = tmp_path / "small.model"
    path.write_bytes(
        build_model_bytes(
            byte_fallback=False, symbols=SYMBOLS, dummy_prefix=True, trims=True
        )
    )
    reference = SentencePieceProcessor(model_file=str(path))
    encoded = (reference.encode(text or "") for text in EDGE_CASE_TEXTS)
    expected = [
        (doc_id, ids, reference.decode(ids)) for doc_id, ids in enumerate(encoded)
    ]
    assert collect_sorted_rows(
        encode_texts(table(spark, enumerate(EDGE_CASE_TEXTS)), path, decode=True)
    ) == sort_rows(expected)
