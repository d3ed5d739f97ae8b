"""Scores documents with a classifier chain (Read, Pfahringer, Holmes and Frank, Machine Learning 2011).

Each category has a logistic regression model whose inputs are its selected text features and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, since target leakage would otherwise make later models
rely on them more than is justified at inference time.

Features ("cues") are words and word prefixes, weighted by log term frequency (log TF). Counts are scaled up for very
short texts but never scaled down for long ones, so abusive content cannot be diluted with harmless text.

Spark reads the texts, counts the features and scores the corpus. Only model fitting runs on the driver, on a matrix of
at most ``max_rows`` labelled documents by ``max_cues`` selected features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    ArrowArray,
    ragged_to_binary,
    binary_to_ragged,
    sliding_uint64,
    hash_spans,
    list_to_ragged,
    mix64,
    lengths_to_offsets,
    collect_by_key,
    iter_row_ranges,
)
from landfall.llm.logistic import fit_logistic, sigmoid
from landfall.llm.stages import (
    ResultBatches,
    map_groups,
    map_texts,
    repartition_if_small,
)
from landfall.llm.words import distinct_per_row, find_words
from landfall.session import pickle_module_by_value
from landfall.workspace import checkpoint_and_measure

pickle_module_by_value(__name__)

# Byte lengths of the word prefixes used as features. They let inflected forms of a word share weights.
STEM_BYTES = (4, 5, 6, 7)
# G-test critical value for association between a feature and a category at the 0.001 significance level.
MIN_G_STATISTIC = 10.83
# Counts in a shorter text are scaled up to this length, or to the training texts' mean length if that is less.
SHORT_TEXT_BYTES = 1000
_BUCKET_TEXT_BYTES = 4 << 20
_SLICE_BYTES = 1 << 19
_PREFILTER_BITS = 18
_UNLABELLED = -1
# Log TF values are quantised to one byte with this step size.
_LOG_TF_STEP = 1 / 8


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercase UTF-8 that belong to letters or digits."""
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 128)
    )
    # Exclude Latin-1 symbols and the general punctuation and symbol blocks, by lead byte and sequence length.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_word


def _extract_features(texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    data, offsets = binary_to_ragged(pc.utf8_lower(texts))
    starts, lengths, word_offsets = find_words(_is_word_byte(data), offsets)
    word_rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(word_offsets))
    prefixes = sliding_uint64(data)[starts]
    rows = [word_rows]
    hashes = [hash_spans(data, starts, lengths)]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        rows.append(word_rows[eligible])
        hashes.append((prefixes[eligible] & LOW_BYTE_MASKS[size]) * GOLDEN_RATIO_64)
    return np.concatenate(rows), np.concatenate(hashes)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format: row indices, vocabulary indices and quantised log TF values."""

    rows: np.ndarray
    cues: np.ndarray
    steps: np.ndarray


def _vectorise_texts(
    texts: ArrowArray, vocabulary: np.ndarray, short_bytes: float
) -> SparseFeatures:
    rows, hashes = _extract_features(texts)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    candidates = np.flatnonzero(
        prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
    )
    indices = np.searchsorted(vocabulary[:-1], hashes[candidates])
    in_vocab = vocabulary[indices] == hashes[candidates]
    pairs, counts = np.unique(
        rows[candidates[in_vocab]].astype(np.int64) << 32 | indices[in_vocab],
        return_counts=True,
    )
    counts = counts * np.maximum(
        1, short_bytes / np.diff(binary_to_ragged(texts)[1])[pairs >> 32]
    )
    return SparseFeatures(
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.rint((1 + np.log(counts)) / _LOG_TF_STEP).astype(np.uint8),
    )


@dataclass(frozen=True)
class ChainStage:
    """One model of a chain, with a weight for every feature in the vocabulary and every preceding category."""

    cue_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(
        self, features: SparseFeatures, previous_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the category's probability for each row of ``previous_probs``."""
        text_logits = np.bincount(
            features.rows,
            self.cue_weights[features.cues] * features.steps * _LOG_TF_STEP,
            len(previous_probs),
        )
        return sigmoid(text_logits + previous_probs @ self.earlier_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain with one stage for each of ``categories``, over the sorted feature hashes in ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    short_bytes: float
    links: tuple[ChainStage, ...]

    def _score(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(self.links)))
        for start, stop in iter_row_ranges(binary_to_ragged(texts)[1], _SLICE_BYTES):
            features = _vectorise_texts(
                texts[start:stop], self.vocabulary, self.short_bytes
            )
            for stage_idx, stage in enumerate(self.links):
                scores[start:stop, stage_idx] = stage.probabilities(
                    features, scores[start:stop, :stage_idx]
                )
        return pa.StructArray.from_arrays(list(scores.T.copy()), self.categories)

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for the full text. Null texts are treated as empty."""
        schema = ", ".join(f"`{category}` double" for category in self.categories)
        return arrow_udf(lambda texts: self._score(texts), schema)(
            make_valid_utf8(text)
        )


@dataclass(frozen=True)
class _TrainingSet:
    """Document labels sorted by ``ids``, with their fold assignments and the list of models to fit."""

    ids: np.ndarray
    labels: np.ndarray
    folds: int

    @property
    def fold(self) -> np.ndarray:
        return (mix64(self.ids.view(np.uint64)) % self.folds).astype(np.int64)

    def models(self) -> list[tuple[int, int | None]]:
        """List the (category index, held-out fold) pairs to fit, where ``None`` means no fold is held out.

        The last category has no per-fold models, since its out-of-fold scores are never used.
        """
        last_idx = self.labels.shape[1] - 1
        folds = [*range(self.folds), None]
        return [
            (idx, fold)
            for idx in range(last_idx + 1)
            for fold in (folds if idx < last_idx else [None])
        ]

    def targets(self, place: int, held_out: int | None) -> np.ndarray:
        """Return the labels of the category at index ``place``, with the held-out fold masked as unlabelled."""
        return np.where(self.fold == held_out, _UNLABELLED, self.labels[:, place])


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents with their ``labels``, deterministically by a hash of the id."""
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    ).dropna()
    binary_labels = (
        (labels[name].cast("double") > 0).cast("int") for name in categories
    )
    max_labels = [coalesce(F.max(label), lit(_UNLABELLED)) for label in binary_labels]
    labelled = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        array(*max_labels).alias("labels")
    )
    labelled = labelled.where(array_max("labels") > _UNLABELLED).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )
    return sample.select("doc_id", "labels", "text")


def _bucket_features(docs: pa.RecordBatch, ids: np.ndarray, buckets: int) -> dict:
    rows, hashes = _extract_features(docs["text"])
    counts = np.bincount(rows, minlength=len(docs))
    hashes, offsets = distinct_per_row(
        hashes[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)
    )
    rows = np.repeat(
        np.searchsorted(ids, docs["doc_id"].to_numpy()).astype(np.int32),
        np.diff(offsets),
    )
    return collect_by_key(
        "bucket",
        ((hashes >> 32) % buckets).astype(np.int32),
        cues=hashes.view(np.int64),
        rows=rows,
    )


def _g_statistic(
    pos_counts: np.ndarray, neg_counts: np.ndarray, num_pos: int, num_neg: int
) -> np.ndarray:
    """Compute each feature's G statistic from its document frequencies in the positive and negative classes."""

    def total_entropy(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray:
        total, first, second = (
            count * np.log(np.maximum(count, 1))
            for count in (first + second, first, second)
        )
        return total - first - second

    return 2 * (
        total_entropy(num_pos, num_neg)
        - total_entropy(pos_counts, neg_counts)
        - total_entropy(num_pos - pos_counts, num_neg - neg_counts)
    )


def _score_features(
    bucket: pa.Table, sample: _TrainingSet, max_cues: int
) -> ResultBatches:
    """For each model, yield the bucket's top features by G statistic, using only that model's training rows."""
    hashes, inverse = np.unique(list_to_ragged(bucket["cues"])[0], return_inverse=True)
    rows = list_to_ragged(bucket["rows"])[0]
    for model_idx, (stage_idx, held_out) in enumerate(sample.models()):
        targets = sample.targets(stage_idx, held_out)
        pos_counts, neg_counts = (
            np.bincount(inverse, (targets == value)[rows], len(hashes))
            for value in (1, 0)
        )
        num_pos = (targets == 1).sum()
        num_neg = (targets == 0).sum()
        g_stats = _g_statistic(pos_counts, neg_counts, num_pos, num_neg)
        selected = np.flatnonzero(g_stats >= MIN_G_STATISTIC)
        selected = selected[np.argsort(-g_stats[selected], kind="stable")[:max_cues]]
        prior = (num_pos + 1) / (num_pos + num_neg + 2)
        log_odds = np.log(pos_counts[selected] / prior + 1) - np.log(
            neg_counts[selected] / (1 - prior) + 1
        )
        yield {
            "model": model_idx,
            "cue": hashes[selected],
            "evidence": g_stats[selected],
            "log_odds": log_odds,
        }


def _select_features(
    texts: DataFrame, text_bytes: int, sample: _TrainingSet, max_cues: int
) -> pa.Table:
    assign_buckets = partial(
        _bucket_features, ids=sample.ids, buckets=text_bytes // _BUCKET_TEXT_BYTES + 1
    )
    bucketed = map_texts(
        texts, assign_buckets, "bucket int, cues array<long>, rows array<int>"
    )
    score_bucket = partial(_score_features, sample=sample, max_cues=max_cues)
    scored = map_groups(
        bucketed,
        ["bucket"],
        score_bucket,
        "model int, cue long, evidence double, log_odds double",
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("evidence"), "cue")
    )
    return (
        scored.withColumn("rank", rank)
        .where(col("rank") <= max_cues)
        .toArrow()
        .sort_by("cue")
    )


def _build_feature_matrix(
    texts: DataFrame, ids: np.ndarray, vocabulary: np.ndarray, short_bytes: float
) -> np.ndarray:
    """Build a dense matrix of quantised log TF values: a row for each of the sorted ``ids``, a column per feature."""

    def vectorise_batch(docs: pa.RecordBatch) -> dict:
        features = _vectorise_texts(docs["text"], vocabulary, short_bytes)
        dense = np.zeros((len(docs), len(vocabulary)), np.uint8)
        dense[features.rows, features.cues] = features.steps
        return {
            "doc_id": docs["doc_id"],
            "steps": ragged_to_binary(
                dense.ravel(), np.arange(len(docs) + 1) * len(vocabulary)
            ),
        }

    matrix = np.zeros((len(ids), len(vocabulary)), np.uint8)
    for batch in (
        map_texts(texts, vectorise_batch, "doc_id long, steps binary")
        .toArrow()
        .to_batches()
    ):
        rows = np.searchsorted(ids, batch["doc_id"].to_numpy())
        matrix[rows] = binary_to_ragged(batch["steps"])[0].reshape(
            len(rows), len(vocabulary)
        )
    return matrix


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_cues: int = 1000,
    folds: int = 4,
) -> ClassifierChain:
    """Fit a chain for the 0/1 columns ``categories`` of ``labels``, in that order, on texts joined by ``doc_id``.

    At most ``max_rows`` labelled documents are used, without truncation. Rows with a null id or text are dropped, and a
    null label excludes a row from that category only. Duplicate ids are resolved by taking the maximum label and the
    maximum text. A category with no positive examples gets a probability near zero for every text.
    """
    if not categories or folds < 2:
        raise ValueError("a chain needs a category and two folds at least")
    texts = _sample_labelled_texts(docs, labels, categories, max_rows)
    texts, metrics = checkpoint_and_measure(texts, bytes=F.sum(octet_length("text")))
    label_table = texts.drop("text").toArrow().sort_by("doc_id")
    sample = _TrainingSet(
        label_table["doc_id"].to_numpy(),
        list_to_ragged(label_table["labels"])[0].reshape(-1, len(categories)),
        folds,
    )
    selected = _select_features(texts, metrics["bytes"] or 0, sample, max_cues)
    vocabulary, vocab_indices = np.unique(
        selected["cue"].to_numpy().view(np.uint64), return_inverse=True
    )
    short_bytes = min(
        SHORT_TEXT_BYTES, (metrics["bytes"] or 0) / max(len(sample.ids), 1)
    )
    feature_matrix = _build_feature_matrix(texts, sample.ids, vocabulary, short_bytes)

    stages = []
    out_of_fold = np.zeros(sample.labels.shape, np.float32)
    for model_idx, (stage_idx, held_out) in enumerate(sample.models()):
        model_mask = selected["model"].to_numpy() == model_idx
        feature_indices = vocab_indices[model_mask]
        scale = np.abs(selected["log_odds"].to_numpy()[model_mask])
        # Scaling by log odds lets informative features take large weights at a small regularisation penalty.
        inputs = np.empty(
            (len(feature_matrix), len(feature_indices) + stage_idx), np.float32
        )
        np.multiply(
            feature_matrix.take(feature_indices, axis=1),
            scale * _LOG_TF_STEP,
            out=inputs[:, : len(feature_indices)],
        )
        inputs[:, len(feature_indices) :] = out_of_fold[:, :stage_idx]
        targets = sample.targets(stage_idx, held_out)
        weights, bias = fit_logistic(inputs, targets == 1, targets != _UNLABELLED)
        if held_out is None:
            feature_weights = np.bincount(
                feature_indices,
                weights[: len(feature_indices)] * scale,
                len(vocabulary),
            )
            stages.append(
                ChainStage(feature_weights, weights[len(feature_indices) :], bias)
            )
        else:
            is_held_out = sample.fold == held_out
            out_of_fold[is_held_out, stage_idx] = sigmoid(
                inputs @ weights.astype(np.float32) + bias
            )[is_held_out]
    return ClassifierChain(tuple(categories), vocabulary, short_bytes, tuple(stages))


def score_documents(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the ``<category>_probability`` columns and a ``rejected`` flag for each row.

    A row is rejected if any category in ``reject`` reaches ``threshold``. Rows are scored independently, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    scored = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", chain.probabilities().alias("scores")
    )
    columns = [
        scored["scores"][name].alias(f"{name}_probability") for name in chain.categories
    ]
    return scored.select(
        "doc_id",
        *columns,
        _meets_threshold(scored["scores"], reject, threshold).alias("rejected"),
    )


def drop_rejected(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``score_documents`` rejects, keeping all columns. The filter needs no shuffle."""
    return repartition_if_small(docs).where(
        ~_meets_threshold(chain.probabilities(), reject, threshold)
    )


def _meets_threshold(
    scores: Column, categories: Sequence[str], threshold: float
) -> Column:
    return array_max(array(*(scores[name] for name in categories))) >= threshold
