"""Shared helpers for the embedding operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, struct


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the minimum row per ``key``, comparing the other columns in order. Rows with a null key are dropped."""
    min_row = F.min(struct(*(name for name in df.columns if name != key))).alias("row")
    return df.where(col(key).isNotNull()).groupBy(key).agg(min_row).select(key, "row.*")
