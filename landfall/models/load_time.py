"""Models load duration as a fixed cost plus a power law in the object's size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor, greatest, lit, log2

from landfall.operators.quantiles import exact_percentiles

_BANDS_PER_DOUBLING = 2
_EXPONENTS = np.arange(4, 25) / 20


@dataclass(frozen=True)
class LoadTimeModel:
    """Predicts ``fixed_ms + rate * size_bytes ** exponent``."""

    fixed_ms: float
    rate: float
    exponent: float

    def predict(self, size_bytes: Column) -> Column:
        """Predict the typical load duration in milliseconds."""
        return self.fixed_ms + self.rate * F.pow(
            greatest(size_bytes, lit(0)), self.exponent
        )

    @classmethod
    def fit(cls, examples: DataFrame) -> LoadTimeModel | None:
        """Fit the model on rows of ``size_bytes`` and ``duration_ms``; return None if the input is empty.

        Spark aggregates the examples to the median duration per size band, which is robust to stalled loads.
        There are at most 127 bands. The curve is fitted to these, weighted by count and by relative error.
        """
        size = greatest("size_bytes", lit(0)).cast("decimal(19,0)")
        examples = examples.withColumn(
            "band", floor(log2(size + 1) * _BANDS_PER_DOUBLING)
        )
        bands = (
            examples.groupBy("band")
            .agg(avg(size).cast("double").alias("size"), count("*").alias("count"))
            .join(
                exact_percentiles(examples, ["band"], "duration_ms", median=50), "band"
            )
            .select("size", "count", "median")
            .collect()
        )
        if not bands:
            return None
        sizes, counts, medians = np.array(sorted(bands), dtype=float).T
        weights = np.sqrt(counts) / np.maximum(medians, 1)

        def fit_curve(exponent: float) -> tuple[float, float, float]:
            design_matrix = np.stack([np.ones_like(sizes), sizes**exponent], axis=1)
            coefficients = np.linalg.lstsq(
                design_matrix * weights[:, None], medians * weights
            )[0]
            return *np.maximum(coefficients, 0).tolist(), float(exponent)

        def compute_absolute_error(curve: tuple[float, float, float]) -> float:
            fixed_ms, rate, exponent = curve
            return counts @ np.abs(fixed_ms + rate * sizes**exponent - medians)

        constant_curves = [(max(median, 0.0), 0.0, 1.0) for median in medians.tolist()]
        return cls(
            *min(
                [*constant_curves, *map(fit_curve, _EXPONENTS)],
                key=compute_absolute_error,
            )
        )
