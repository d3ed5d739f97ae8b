from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_text,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_tables(spark, directory, docs: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in docs
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{directory}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, library_ids):
    rng = random.Random(1)
    clean_docs = {doc_id: generate_random_text(rng, 150) for doc_id in range(200)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS[:-2], 600)) | {None: "no id"}
    # A made-up word stands in for abusive language.
    toxic_docs = {
        doc_id: f"{generate_random_text(rng, 50)} snarglefoot {generate_random_text(rng, 50)}"
        for doc_id in range(200, 260)
    }
    duplicates = {300: clean_docs[0], 301: replace_random_words(rng, clean_docs[1], 2)}
    span_duplicates = {
        400: f"[{clean_docs[2][100:500]}]{generate_random_text(rng, 200)}"
    }
    docs = [
        *(clean_docs | edge_cases | toxic_docs | duplicates | span_duplicates).items(),
        (3, clean_docs[3]),
    ]
    labels = [
        (doc_id, doc_id % 2, int(doc_id in toxic_docs)) for doc_id in range(50, 240)
    ]

    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, labels), str(tmp_path / "out")
    )

    final_docs = clean_docs | edge_cases | {400: "[" + span_duplicates[400][401:]}
    expected_by_stage = {
        "toxicity": [row for row in docs if row[0] not in toxic_docs],
        "near_dedup": (clean_docs | edge_cases | span_duplicates).items(),
        "suffix_dedup": final_docs.items(),
    }
    for stage, expected_rows in expected_by_stage.items():
        output = pq.read_table(tmp_path / "out" / stage)
        assert (
            output.column_names
            == pq.read_table(tmp_path / "documents.parquet").column_names
        )
        assert Counter(
            (row["doc_id"], row["text"]) for row in output.to_pylist()
        ) == Counter(expected_rows)
        assert all(
            row["n_chars"] == len(row["text"])
            for row in output.to_pylist()
            if row["text"] is not None
        )
    token_counts = collect_sorted_rows(packed_df.groupBy("doc_id").sum("length"))
    assert dict(token_counts) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in final_docs.items()
    }


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_pipeline_handles_corpus_without_text(spark, tmp_path, docs):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, []))
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [(1, 1)] * len(docs)
