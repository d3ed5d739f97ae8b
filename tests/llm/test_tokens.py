"""Tests for the token stream, sequence packing and token file storage."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import chunks, jobs
from landfall.llm.packing import (
    PackingCosts,
    assemble_sequences,
    find_optimal_splits,
    pack_sequences,
)
from landfall.llm.range_coder import CorruptBlockError, decode_block, encode_block
from landfall.llm.token_files import read_tokens, write_tokens
from landfall.llm.token_stream import TextEncoder, TokenStream
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_random_text,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,!?'<>|s1aZéàö÷ßя中 \u0085 　 \x1c",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return TextEncoder(byte_tokenizer.read_bytes())


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Return edge-case rows in token stream order."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 20_000),
        *(generate_random_text(rng, rng.randint(1, 200)) for _ in range(100)),
    ]
    return [
        (-(2**63), "least"),
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
        (2**63 - 1, "x"),
        (None, "no id"),
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=500)
def test_chunked_encoding_matches_whole_text_encoding(encoder, library_ids, texts):
    assert split_by_offsets(*encoder.encode(pa.array(texts))) == list(
        map(library_ids, texts)
    )


def test_encoding_is_unaffected_by_hash_collisions_and_cache_state(
    byte_tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(
        chunks, "hash_spans", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    monkeypatch.setattr(chunks, "MAX_CACHE_BYTES", 10_000)
    encoder = TextEncoder(byte_tokenizer.read_bytes())
    for seed in (1, 2, 1, 3, 4, 1):
        text = generate_random_text(random.Random(seed), 100)
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = jobs.resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        split_by_offsets(
            *TextEncoder(path.read_bytes()).encode(pa.array(EDGE_CASE_TEXTS))
        )
        == expected
    )


@given(
    st.dictionaries(st.integers(1, 80), st.integers(0, 4), min_size=1),
    st.integers(1, 20),
    st.integers(4, 30),
)
@settings(deadline=None, max_examples=300)
def test_optimal_split_cost_matches_brute_force(penalties, window, default_penalty):
    min_costs = [0]
    for position in range(1, max(penalties) + 1):
        min_costs.append(
            min(min_costs[-window:]) + window + penalties.get(position, default_penalty)
        )
    splits = find_optimal_splits(sorted(penalties.items()), window, default_penalty)
    assert (splits[0], splits[-1]) == (0, max(penalties))
    assert all(0 < stop - start <= window for start, stop in pairwise(splits))
    assert (
        sum(window + penalties.get(split, default_penalty) for split in splits[1:])
        == min_costs[-1]
    )


def test_packs_all_sample_tokens_in_order_with_little_padding(
    spark, corpus_dir, corpus, library_ids
):
    segments = jobs.packed_sequences(spark, corpus_dir).toArrow().to_pylist()
    segments.sort(key=lambda segment: (segment["sequence_id"], segment["offset"]))
    segments_by_doc = [
        (doc_id, list(doc_segments))
        for doc_id, doc_segments in groupby(segments, lambda segment: segment["doc_id"])
    ]
    assert [doc_id for doc_id, _ in segments_by_doc] == list(corpus)
    sentence_end_ids = {library_ids(terminator)[0] for terminator in (*".?!\n", "!!")}
    split_counts = Counter()
    for doc_id, doc_segments in segments_by_doc:
        ids, start = [*library_ids(corpus[doc_id]), 0], 0
        for segment in doc_segments:
            stop = start + segment["length"]
            assert (segment["start"], segment["doc_tokens"], segment["ids_crc32"]) == (
                start,
                len(ids),
                crc(ids[start:stop]),
            )
            split_counts[ids[stop - 1] in sentence_end_ids] += stop < len(ids)
            start = stop
        assert start == len(ids)
    sequence_lengths = []
    for _, doc_segments in groupby(segments, lambda segment: segment["sequence_id"]):
        offsets, lengths = zip(
            *((segment["offset"], segment["length"]) for segment in doc_segments)
        )
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.98 * 1024
    # A quarter of the sample is too far from a sentence boundary to justify the extra padding.
    assert split_counts[True] > 0.7 * split_counts.total()


def test_question_mark_in_url_is_not_sentence_boundary(
    spark, byte_tokenizer, library_ids
):
    sentence = "Is this the page that you meant?"
    url_prefix = " See find?"
    stream = TokenStream(
        table(spark, [(1, f"{sentence}{url_prefix}page")]), byte_tokenizer, 0
    )
    packed_df = pack_sequences(
        stream, PackingCosts(window=len(library_ids(sentence + url_prefix)))
    )
    assert sorted(collect_sorted_rows(packed_df, "start")) == [
        (0,),
        (len(library_ids(sentence)),),
    ]


def test_packing_edge_case_rows_is_independent_of_partitioning(
    spark, byte_tokenizer, library_ids, odd_rows, many_ranges
):
    docs_df = with_conflicting_columns(table(spark, odd_rows))
    costs = PackingCosts(window=64)
    packed_df = pack_sequences(TokenStream(docs_df, byte_tokenizer, 70_000), costs)
    unpadded_ids = []
    for _, sequence_bytes, lengths in sorted(
        collect_sorted_rows(assemble_sequences(packed_df, 64, pad_id=7))
    ):
        ids = np.frombuffer(sequence_bytes, "<u4").tolist()
        assert ids[sum(lengths) :] == [7] * (64 - sum(lengths))
        unpadded_ids += ids[: sum(lengths)]
    assert unpadded_ids == [
        token for _, text in odd_rows for token in (*library_ids(text), 70_000)
    ]
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_sequences(TokenStream(docs_df.coalesce(1), byte_tokenizer, 70_000), costs)
    )


def test_sample_round_trips_through_token_files(
    spark, corpus_dir, corpus, library_ids, tmp_path
):
    ids = [[*library_ids(text), 2] for text in corpus.values()]
    expected = zip(
        corpus, accumulate(map(len, ids), initial=0), map(len, ids), map(crc, ids)
    )
    assert collect_sorted_rows(
        jobs.token_file_round_trip(spark, corpus_dir, str(tmp_path / "tokens"))
    ) == sort_rows(expected)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.1 * sum(
        map(len, ids)
    )


def test_token_files_preserve_order_of_edge_case_rows(
    spark, byte_tokenizer, library_ids, odd_rows, many_ranges, tmp_path
):
    output_dir = tmp_path / "tokens [1]"
    write_tokens(
        TokenStream(
            with_conflicting_columns(table(spark, odd_rows)), byte_tokenizer, 2
        ),
        str(output_dir),
    )
    ids = [np.array([*library_ids(text), 2], "<u4") for _, text in odd_rows]
    doc_ids = [doc_id for doc_id, _ in odd_rows]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(bytes, ids)
    )
    assert collect_sorted_rows(read_tokens(spark, str(output_dir))) == sort_rows(
        expected
    )
    files = sorted(output_dir.glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert [doc_id for block in blocks for doc_id in block] == doc_ids


def test_null_id_rows_are_distributed_across_range_partitions(
    spark, byte_tokenizer, library_ids, many_ranges
):
    texts = [generate_random_text(random.Random(seed), 100) for seed in range(200)]
    packed_df = pack_sequences(
        TokenStream(table(spark, ((None, text) for text in texts)), byte_tokenizer, 0)
    )
    sequence_ids, lengths = zip(
        *collect_sorted_rows(packed_df, "sequence_id", "length")
    )
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) > 4
    assert sum(lengths) == sum(len(library_ids(text)) + 1 for text in texts)


def test_empty_input_produces_no_segments_or_blocks(spark, byte_tokenizer, tmp_path):
    stream = TokenStream(table(spark, []), byte_tokenizer, 0)
    write_tokens(stream, str(tmp_path / "tokens"))
    assert (
        collect_sorted_rows(pack_sequences(stream))
        == collect_sorted_rows(read_tokens(spark, str(tmp_path / "tokens")))
        == []
    )


@pytest.mark.parametrize(
    ("count", "vocabulary"),
    [(0, 5), (1, 1), (513, 2), (5000, 1 << 19), (300_000, 50_257)],
)
def test_blocks_of_random_and_constant_ids_round_trip(count, vocabulary):
    for ids in (
        np.random.default_rng(count).integers(0, vocabulary, count),
        np.full(count, vocabulary - 1),
    ):
        assert decode_block(encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    # Each ID is determined by the previous ID in the first stream, but needs the previous two in the second.
    order1_ids = np.arange(200_000) % 1000
    order2_ids = [0, 1]
    while len(order2_ids) < 200_000:
        order2_ids.append((order2_ids[-1] + order2_ids[-2]) % 250)
    for ids in (order1_ids, np.array(order2_ids)):
        shuffled = np.random.default_rng(1).permutation(ids)
        assert (
            5 * len(encode_block(ids, 50_000))
            < len(encode_block(shuffled, 50_000))
            < 1.35 * len(ids)
        )


def test_decode_raises_on_corrupt_or_truncated_block():
    block = encode_block(np.arange(1000), 1000)
    # Simulate corruption with single-bit flips.
    flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (0, 9, 100, len(block) - 1)
    ]
    for corrupt_block in (*flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
