"""Readers for the input tables and the CSV, JSON, gzip and Parquet objects they contain."""
