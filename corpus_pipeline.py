"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written as
Parquet to shared storage and read back as the next stage's ``docs``, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from landfall.llm.chosen_path import JaccardConfig, drop_near_duplicates
from landfall.llm.jobs import (
    REJECTING_CATEGORIES,
    read_corpus_table,
    train_toxicity_chain,
    build_training_pieces,
)
from landfall.llm.suffix_dedup import remove_duplicate_spans
from landfall.llm.toxicity import drop_rejected
from landfall.workspace import escape_glob, new_run_folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the labelled documents.

    If there are no toxic training examples, all documents are kept.
    """
    return drop_rejected(
        docs, train_toxicity_chain(spark, docs, sf_dir), REJECTING_CATEGORIES
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the lowest-id row of each cluster.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, JaccardConfig(words=5, percent=80))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null and empty texts pass through unchanged.
    """
    docs = remove_duplicate_spans(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids and position in a sequence.

    A null text produces only the end token id.
    """
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to ``<root>/<stage name>``."""
    root = root or new_run_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(escape_glob(f"{root}/{name}"))
    return docs
