from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from landfall.llm import jobs, toxicity
from landfall.llm.logistic import PENALTY, fit_logistic, sigmoid
from landfall.llm.toxicity import drop_rejected, score_documents, train_chain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_random_text,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels built with made-up abusive words. Only every third row has a `toxic` label."""
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.15
        abusive_words = [rng.choice(["Snarglefoot!", "“snargled”"])] * is_insult + [
            "grunkify"
        ] * is_threat
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_random_text(rng, 20),
                        *abusive_words,
                        generate_random_text(rng, 20),
                    ]
                ),
            )
        )
        labels.append(
            (
                doc_id,
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat) if doc_id % 3 == 0 else None,
            )
        )
    docs = table(spark, [*docs, docs[0], (None, "no id"), (900, None)])
    labels = table(
        spark,
        [*labels, labels[0], (None, 1, 1, 1), (900, 1, 1, 1), (5000, 1, 1, 1)],
        LABELS_SCHEMA,
    )
    return with_conflicting_columns(docs), labels


@pytest.fixture(scope="module")
def chain(labelled):
    return train_chain(*labelled, ["insult", "threat", "toxic"])


def test_classifies_held_out_documents_accurately(spark, data_root):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    chain = train_chain(docs_df, labels_df.where(~is_held_out), jobs.CHAIN_CATEGORIES)
    scores_pdf = (
        score_documents(docs_df, chain, ["toxic"])
        .join(labels_df.where(is_held_out), "doc_id")
        .toPandas()
    )
    # Some low-quality sample documents are labelled toxic even though they only repeat one harmless word.
    assert (
        scores_pdf["rejected"][
            (scores_pdf["toxic"] == 1) & (scores_pdf["quality"] == 1)
        ].mean()
        >= 0.97
    )
    assert scores_pdf["rejected"][scores_pdf["toxic"] == 0].mean() <= 0.003


def test_detects_abusive_word_variants_even_at_end_of_long_text(spark, chain):
    long_text = generate_random_text(random.Random(2), 50_000)
    docs_df = table(
        spark, [(1, long_text), (2, f"{long_text} SNARGLING"), (3, "(grunkify)")]
    )
    scores_pdf = (
        score_documents(docs_df, chain, ["insult", "threat"])
        .orderBy("doc_id")
        .toPandas()
    )
    assert scores_pdf["rejected"].tolist() == [False, True, True]
    assert (scores_pdf["threat_probability"] > 0.5).tolist() == [False, False, True]


def test_drop_rejected_preserves_edge_case_rows_and_all_columns(spark, chain):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, [*clean_rows, (50, "snarglefoot grunkify"), (None, "grunkify")])
    )
    filtered_df = drop_rejected(docs_df, chain, ["toxic"])
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)


def test_chained_classifiers_use_earlier_categories_as_features(chain):
    assert [len(classifier.earlier_weights) for classifier in chain.links] == [0, 1, 2]
    assert (chain.links[2].earlier_weights > 0).all()


def test_chain_trains_on_out_of_fold_probabilities(labelled, monkeypatch):
    fits = []

    def spy_fit(features, targets, train_mask):
        weights, bias = fit_logistic(features, targets, train_mask)
        fits.append((features, train_mask, sigmoid(features @ weights + bias)))
        return weights, bias

    monkeypatch.setattr(toxicity, "fit_logistic", spy_fit)
    train_chain(*labelled, ["insult", "toxic"], max_rows=300, folds=3)
    *fold_fits, _, (final_features, _, _) = fits
    assert len(final_features) <= 300
    assert (sum(~train_mask for _, train_mask, _ in fold_fits) == 1).all()
    for _, train_mask, probabilities in fold_fits:
        assert np.allclose(
            final_features[~train_mask, -1], probabilities[~train_mask], atol=1e-4
        )


def test_chain_trained_without_labels_rejects_nothing(spark):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    chain = train_chain(docs_df, table(spark, [], LABELS_SCHEMA), ["insult", "toxic"])
    assert collect_sorted_rows(
        score_documents(docs_df, chain, ["toxic"]), "doc_id", "rejected"
    ) == [(1, False), (2, False)]
    assert (
        collect_sorted_rows(score_documents(table(spark, []), chain, ["toxic"])) == []
    )


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 5))
    targets = rng.random(500) < sigmoid(features @ np.arange(5) - 1)
    weights, bias = fit_logistic(features, targets, np.ones(500, bool))
    assert (
        np.abs(
            (sigmoid(features @ weights + bias) - targets) @ features
            + PENALTY * weights
        ).max()
        < 0.1
    )
