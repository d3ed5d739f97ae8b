from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import anchors, jobs, suffix_dedup, suffix_runs
from landfall.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from landfall.llm.suffix_runs import ENTRY_DTYPE, merge_runs, decode_run, encode_run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    get_final_plan,
    sort_rows,
    generate_random_text,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)


def brute_force_deduplicate_spans(
    docs: dict[int, str | None], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the duplicate spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        content = (docs[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (window := content[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        remaining_bytes = b"".join(
            content[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes
    return results


def test_sample_span_deduplication_matches_brute_force(spark, corpus_dir, corpus):
    expected = (
        (
            doc_id,
            size := len(corpus[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force_deduplicate_spans(
            corpus, 100
        ).items()
    )
    assert collect_sorted_rows(jobs.repeated_passages(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("width", "max_alike"), [(100, 1 << 16), (100, 5), (24, 1 << 16), (30, 3)]
)
def test_overlapping_periodic_and_frequent_spans_match_brute_force_across_blocks(
    spark, monkeypatch, width, max_alike
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(suffix_dedup, "MAX_ALIKE", max_alike)
    monkeypatch.setattr(anchors, "BATCH_STRETCHES", 1000)
    rng = random.Random(width)
    passage = generate_random_text(rng, 80)
    line = generate_random_text(rng, 10)
    long_text = generate_random_text(rng, 8000)
    ascii_text = passage.encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[passage] * 40,
        *(replace_random_words(rng, passage, rng.randint(1, 6)) for _ in range(60)),
        *(
            f"{generate_random_text(rng, 20)} {line} {generate_random_text(rng, 20)}"
            for _ in range(60)
        ),
        *(passage[start : start + rng.randint(20, 140)] for start in range(0, 400, 7)),
        *("".join(rng.choices(["\0" * 9, "\0é", "x" * 13], k=60)) for _ in range(30)),
        *(
            ascii_text[:width],
            ascii_text[:width],
            ascii_text[width : 2 * width - 1],
            ascii_text[width : 2 * width - 1],
            long_text + long_text,
        ),
    ]
    docs = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows = collect_sorted_rows(
        find_duplicate_spans(
            with_conflicting_columns(table(spark, docs.items())), width
        ),
        "doc_id",
        "removed",
        "kept",
    )
    actual = {
        doc_id: ([tuple(span.values()) for span in spans], remaining_bytes or b"")
        for doc_id, spans, remaining_bytes in rows
    }
    assert actual == brute_force_deduplicate_spans(docs, width)


def test_span_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_random_text(random.Random(1), 40)
    # In UTF-8, è and é share their first byte, and é and ĩ share their last byte.
    first_row = (1, f"é{passage}è")
    rows = [
        first_row,
        first_row,
        (2, f"ĩ{passage}é"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, f"no id:{passage}"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [first_row, (2, "ĩé"), (4, None), (5, ""), (None, "no id:")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == sort_rows(
        (*row, "kept") for row in expected
    )


def test_empty_input_returns_no_duplicate_spans(spark):
    assert collect_sorted_rows(find_duplicate_spans(table(spark, []))) == []


def test_texts_are_shuffled_once(spark, data_root):
    assert (
        get_final_plan(jobs.repeated_passages(spark, str(data_root / "sf0.001"))).count(
            "ReusedExchange"
        )
        == 2
    )


def round_trip_front_coding(suffixes: list[bytes], width: int):
    entries = np.zeros(len(suffixes), ENTRY_DTYPE)
    entries["ahead"] = list(map(len, suffixes))
    padded = np.frombuffer(
        b"".join(suffix.ljust(width, b"\0") for suffix in suffixes), np.uint8
    ).reshape(-1, width)
    return decode_run(encode_run(entries, padded, padded[:, :0])).suffixes(width)


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
@settings(deadline=None)
def test_merge_runs_returns_sorted_order_and_common_prefix_lengths(runs):
    run_indices, lcp_lengths = merge_runs(
        [round_trip_front_coding(run, 6) for run in runs]
    )
    iterators = list(map(iter, runs))
    merged = [next(iterators[run_index]).ljust(6, b"\0") for run_index in run_indices]
    assert merged == sorted(suffix.ljust(6, b"\0") for run in runs for suffix in run)
    assert lcp_lengths == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_merge_runs_does_not_recompare_matched_bytes(monkeypatch):
    original_compare = suffix_runs._compare_from
    match_lengths = []

    def spy_compare(prefix_length, left, right):
        result = original_compare(prefix_length, left, right)
        match_lengths.append(result[0] - prefix_length)
        return result

    monkeypatch.setattr(suffix_runs, "_compare_from", spy_compare)
    rng = random.Random(1)
    runs = [sorted(b"x" * 90 + rng.randbytes(10) for _ in range(50)) for _ in range(13)]
    input_lcp_total = sum(
        lcp_length
        for run in runs
        for lcp_length, _ in round_trip_front_coding(run, 100)
    )
    _, lcp_lengths = merge_runs([round_trip_front_coding(run, 100) for run in runs])
    assert sum(match_lengths) == sum(lcp_lengths) - input_lcp_total
