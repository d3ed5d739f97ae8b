from __future__ import annotations

import random
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from landfall.llm import jobs, sentence_pieces
from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.sentence_pieces import (
    LibraryMismatchError,
    PieceModel,
    decode_ids,
    encode_texts,
    merge_symbols,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_random_text,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return jobs.resolve_tokenizer_path(jobs.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(model_path.read_bytes())


def test_sample_round_trip_matches_sentencepiece(spark, corpus_dir, corpus, library):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = (
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in zip(corpus, library.encode(list(corpus.values())))
    )
    assert collect_sorted_rows(jobs.piece_round_trip(spark, corpus_dir)) == sort_rows(
        expected
    )


def test_encodes_and_decodes_edge_case_rows_independently(spark, model_path, library):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(random.Random(1), 50_000),
                "ab" * 50_000,
            ]
        ),
        (4, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_texts(with_conflicting_columns(table(spark, rows)), model_path)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert collect_sorted_rows(encoded_df) == sort_rows(expected)
    ids_df = table(spark, [*expected, (99, None)], "doc_id long, ids array<int>")
    expected_texts = [
        *((doc_id, library.decode(ids)) for doc_id, ids in expected),
        (99, ""),
    ]
    assert collect_sorted_rows(decode_ids(ids_df, model_path)) == sort_rows(
        expected_texts
    )
    assert (
        collect_sorted_rows(
            decode_ids(encode_texts(table(spark, []), model_path), model_path)
        )
        == []
    )


@given(
    st.lists(
        st.text(" ▁\n\r\t.-=aeinthé1中𝄞", max_size=60) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    ids, offsets = model.encode(pa.array(texts))
    assert [
        ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == library.encode(texts)


@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 28705]) | st.integers(0, 31_999)
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=400)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, rows):
    ids = np.fromiter(chain(*rows), np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, rows))))
    assert model.decode(ids, offsets) == list(map(library.decode, rows))


def test_merges_highest_priority_pair_first_and_leftmost_on_tie():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 1, "cd": 2, "bc": 3, "abcd": 4}) == ["abcd"]


def test_encode_raises_on_sentencepiece_mismatch(model_path, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda text, priorities: list(text)
    )
    with pytest.raises(LibraryMismatchError):
        PieceModel(model_path.read_bytes()).encode(pa.array(["", "the"]))
