"""Optimizer barrier that prevents re-evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` only once per row. Use the result as a top-level column in a ``select``.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a document for
    every reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return explode(array(expr))
