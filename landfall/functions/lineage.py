"""Lineage columns that record the processing time and source file of every output row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, concat, lit, lower, transform, when

PROCESSING_TIMESTAMP = "_processing_timestamp"
SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = (PROCESSING_TIMESTAMP, SOURCE_FILE)


def with_lineage(
    df: DataFrame, source_file: Column, processing_time: datetime
) -> DataFrame:
    """Add the lineage columns. Existing columns with the same names (case-insensitive) are replaced in place."""
    return df.withColumns(
        {PROCESSING_TIMESTAMP: lit(processing_time), SOURCE_FILE: source_file}
    )


def column_names_with_lineage(columns: Column | str) -> Column:
    """Return the column names that ``with_lineage`` would produce for the given input columns."""
    normalized_names = transform(
        columns,
        lambda name: when(lower(name).isin(*LINEAGE_COLUMNS), lower(name)).otherwise(
            name
        ),
    )
    return concat(
        normalized_names, array_except(lit(list(LINEAGE_COLUMNS)), normalized_names)
    )
