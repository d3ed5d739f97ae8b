"""Classifies a file's feed from the format of its cells, using multinomial naive Bayes.

Cells are reduced to shapes such as ``9999-99-99`` or ``M9-999``, so neither column order nor a missing header
matters. All sums are over integers, so that results do not depend on how rows are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    log1p,
    pmod,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from landfall.operators.skew import skew_join

# Shapes are hashed to this many features, which bounds the row count of the model and of each object's profile.
NUM_FEATURES = 1 << 18
_WORDS_PATTERN = r'[a-z "\x80-\x{10FFFF}]+'
_SHARE_SCALE = 1_000_000
_UNSEEN_SHARE = 1e-6
# Cells within a file are highly correlated, so the confidence uses this effective sample size per file.
_EFFECTIVE_CELLS = 5


def compute_shape_profiles(lines: DataFrame) -> DataFrame:
    """Compute the ``share`` of cells per ``object_id`` and ``shape``, in millionths, from the ``text`` of data lines."""
    shapes = regexp_replace(
        translate("text", "012345678", "9" * 9), _WORDS_PATTERN, "a"
    )
    total_cells = F.sum("count").over(Window.partitionBy("object_id"))
    return (
        lines.select("object_id", explode(split(shapes, ",")).alias("shape"))
        .groupBy("object_id", pmod(F.hash("shape"), lit(NUM_FEATURES)).alias("shape"))
        .count()
        .select(
            "object_id",
            "shape",
            ceil(col("count") / total_cells * _SHARE_SCALE).alias("share"),
        )
    )


@dataclass(frozen=True)
class FeedClassifier:
    """Naive Bayes model. ``weights`` has one row per known ``shape``, with its ``evidence`` for each of ``feeds``."""

    feeds: list[str]
    weights: DataFrame

    @classmethod
    def fit(cls, profiles: DataFrame, labels: DataFrame) -> FeedClassifier:
        """Fit on the output of ``compute_shape_profiles`` for objects labelled with a ``feed``, weighted equally.

        The labels must come from a fixed list, such as the declared feeds.
        """
        class_sizes = dict(sorted(labels.groupBy("feed").count().collect()))

        def compute_evidence(feed: str) -> Column:
            mean_share = F.sum(when(col("feed") == feed, col("share")).otherwise(0)) / (
                class_sizes[feed] * _SHARE_SCALE
            )
            return ceil(log1p(mean_share / _UNSEEN_SHARE) * _SHARE_SCALE)

        evidence_per_feed = array(*map(compute_evidence, class_sizes)).alias("evidence")
        return cls(
            list(class_sizes),
            profiles.join(labels, "object_id").groupBy("shape").agg(evidence_per_feed),
        )

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Return ``predicted_feed`` and ``confidence`` per ``object_id``; both are null if the model has no feeds.

        The confidence is the feed's probability, discounted by the share of cells with shapes unseen for that feed.
        """
        if not self.feeds:
            null_predictions = {
                "predicted_feed": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
            return profiles.select("object_id").distinct().withColumns(null_predictions)

        def score_feed(index: int, feed: str) -> Column:
            evidence = coalesce(get("evidence", index), lit(0))
            share = col("share")
            return struct(
                (F.sum(share * evidence) / _SHARE_SCALE**2 * _EFFECTIVE_CELLS).alias(
                    "score"
                ),
                lit(feed).alias("feed"),
                (F.sum(when(evidence > 0, share).otherwise(0)) / F.sum(share)).alias(
                    "familiar"
                ),
            )

        candidates = array(
            *(score_feed(*indexed_feed) for indexed_feed in enumerate(self.feeds))
        ).alias("candidates")
        best = col("best")
        normalizer = aggregate(
            "candidates", lit(0.0), lambda acc, x: acc + exp(x["score"] - best["score"])
        )
        return (
            skew_join(profiles, self.weights, ["shape"])
            .groupBy("object_id")
            .agg(candidates)
            .withColumn("best", array_max("candidates"))
            .select(
                "object_id",
                best["feed"].alias("predicted_feed"),
                (best["familiar"] / normalizer).alias("confidence"),
            )
        )
