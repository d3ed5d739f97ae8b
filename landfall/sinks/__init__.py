"""Sinks for per-object Parquet directories and tables that are updated incrementally by batch."""
