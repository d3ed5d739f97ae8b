"""Predefined corpus jobs with the signature ``(spark, data_dir)`` that process full tables with production settings.

``data_dir`` contains ``documents.parquet`` and, for some jobs, ``labels.parquet`` or ``embeddings.parquet``. When an
operator returns text or token ids, its job returns their digests instead, so that two runs can be compared cheaply.
Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from landfall.llm.ball_tree import quantise, top_k
from landfall.llm.chosen_path import JaccardConfig, cluster_near_duplicates
from landfall.llm.collision_counting import CosineConfig, cluster_near_duplicate_vectors
from landfall.llm.licenses import scan_licenses
from landfall.llm.packing import PackingCosts, pack_sequences
from landfall.llm.ring_sharding import HashRing, assign_shards
from landfall.llm.sentence_pieces import encode_texts
from landfall.llm.suffix_dedup import find_duplicate_spans
from landfall.llm.token_files import read_tokens, write_tokens
from landfall.llm.token_stream import TokenStream
from landfall.llm.toxicity import ClassifierChain, score_documents, train_chain
from landfall.workspace import escape_glob, new_run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Label columns in classifier chain order, and the subset that causes a document to be rejected.
CHAIN_CATEGORIES = ("quality", "toxic")
REJECTING_CATEGORIES = ("toxic",)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. Only the process that plans the job reads the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_chain(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ClassifierChain:
    """Train a classifier chain on the ``docs`` that appear in the ``labels`` table."""
    return train_chain(
        docs, read_corpus_table(spark, data_dir, "labels"), CHAIN_CATEGORIES
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs``, each terminated by id 0, into 1,024-token sequences and return the pieces with checksums."""
    stream = TokenStream(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    pieces = pack_sequences(stream, PackingCosts(window=1024)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 85% on three-word shingles."""
    config = JaccardConfig(words=3, percent=85, miss=1e-6)
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), config
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for every labelled category and whether it is rejected as toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(
        docs, train_toxicity_chain(spark, docs, data_dir), REJECTING_CATEGORIES
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine threshold of 0.98."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), CosineConfig(cosine=0.98)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100+ bytes and return each document's removal counts and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return find_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(coalesce("kept", lit(b"")), 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    return build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th id, with components quantised to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 1024).alias("vector")
    )
    return top_k(
        vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=10,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licenses and notices that match all or part of each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one. ``law`` labels this strategy ``rows``.

    Identical texts go to the same shard unless it is full. ``size`` is the text length in bytes plus one.
    ``grown_shard`` is null because, with bounded loads, a document's shard in a larger ring also depends on the other
    documents.
    """
    content = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    sharded_df = assign_shards(
        docs, HashRing(shards=16), key="text_hash", tie_break="doc_id"
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, terminated by id 2, to ``root``, then read them back and summarise them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    root = root or new_run_folder(spark, "tokens")
    write_tokens(
        TokenStream(
            docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=2
        ),
        root,
    )
    return read_tokens(spark, root).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
