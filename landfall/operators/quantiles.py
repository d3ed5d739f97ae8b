"""Exact quantiles of integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from landfall.operators.skew import skew_join, running_sum, with_running_aggregates

_BLOCK_BITS = 16


def exact_percentiles(
    df: DataFrame, group_keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return, per group, the non-null ``value_col`` at rank ``ceil(percentile / 100 * n)`` for each named percentile.

    Value counts are pre-aggregated before the shuffle, and the distinct values are ranked in blocks of bounded size.
    """
    value_counts = (
        df.where(col(value_col).isNotNull()).groupBy(*group_keys, value_col).count()
    )
    ranked_df = with_running_aggregates(
        value_counts,
        group_keys,
        [value_col],
        shiftright(value_col, _BLOCK_BITS),
        lesser=running_sum(col("count")),
    )
    ranked_df = skew_join(
        ranked_df,
        value_counts.groupBy(*group_keys).agg(F.sum("count").alias("total")),
        group_keys,
    )
    ranked_df = ranked_df.withColumn("rank", col("lesser") + col("count"))
    return ranked_df.groupBy(*group_keys).agg(
        *(
            F.min(
                when(col("rank") * 100 >= col("total") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
