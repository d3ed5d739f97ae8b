from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import chosen_path, jobs, set_overlap, sizing
from landfall.llm.chosen_path import (
    JaccardConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from landfall.llm.words import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    sort_rows,
    find_connected_components,
    generate_random_text,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_deduplicate(
    docs: dict[int, str | None], shingle_size: int, percent: int
) -> list[tuple]:
    shingles = {
        doc_id: set(map(hash, get_shingles(text, shingle_size)))
        for doc_id, text in docs.items()
    }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    cluster_ids = find_connected_components(
        docs,
        (
            pair
            for pair in combinations(docs, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sort_rows(
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in docs
    )


def test_sample_clusters_match_brute_force(spark, corpus_dir, corpus):
    assert collect_sorted_rows(
        jobs.near_duplicate_documents(spark, corpus_dir)
    ) == brute_force_deduplicate(corpus, 3, 85)


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_edge_case_clusters_match_brute_force_with_small_leaves_and_partitions(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(chosen_path, "LEAF_SIZE", 24)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr(set_overlap, "PART_MEMBERS", 16)
    rng = random.Random(1)
    base_text = generate_random_text(rng, 120)
    template = generate_random_text(rng, 70)
    long_text = generate_random_text(rng, 30_000)
    edit_chain = [generate_random_text(rng, 100)]
    for _ in range(60):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    # The first pair built from these has a Jaccard similarity of exactly 17/20; the second is just below that.
    at_threshold = generate_random_text(rng, 22).split()
    below_threshold = generate_random_text(rng, 21).split()
    texts = [
        *(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:19],
                below_threshold,
                below_threshold[:18],
            )
        ),
        *[base_text] * 100,
        *(replace_random_words(rng, base_text, rng.randint(1, 9)) for _ in range(120)),
        *(f"{template} {generate_random_text(rng, 30)}" for _ in range(150)),
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        *(long_text, replace_random_words(rng, long_text, 300), "TWO\twords"),
    ]
    docs = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(table(spark, docs.items())), JaccardConfig(3, 85)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_deduplicate(docs, 3, 85)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rng = random.Random(2)
    text = generate_random_text(rng, 200)
    other_text = generate_random_text(rng, 200)
    expected = [(1, text), (4, other_text), (5, None), (6, None), (7, ""), (None, text)]
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *expected,
                (2, text),
                (3, replace_random_words(rng, text, 2)),
                (4, other_text),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == sort_rows(
        (*row, "kept") for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(cluster_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_counts_match_distinct_word_ngrams(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "abcdefghij abcdefghik abcdefghij a\x00 a",
        "x y x y x y x",
    ]
    assert np.diff(shingle_sets(pa.array(texts), size)[1]).tolist() == [
        len(get_shingles(text, size)) for text in texts
    ]


def test_intersection_sizes_are_exact_for_rare_and_common_shingles():
    rng = random.Random(3)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(20, 3000), 40)}
        for _ in range(200)
    ]
    overlaps = set_overlap.pairwise_intersection_sizes(
        np.array([shingle for shingles in sets for shingle in shingles]),
        np.array(list(map(len, sets))),
    )
    assert all(
        overlaps[i, j] == len(sets[i] & sets[j]) for i, j in combinations(range(200), 2)
    )


def test_tree_count_grows_moderately_with_recall():
    assert 10 < JaccardConfig(miss=1e-3).trees < JaccardConfig(miss=1e-6).trees < 100
