"""Quoting for column names that come from data or configuration and may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Backtick-quote an identifier for use in SQL or DDL."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quote_identifier(name))
