"""Event-driven file ingestion on Spark.

This package decodes object store notifications, reads the referenced objects, adds lineage columns to
every row and writes Parquet. Successful and failed loads are recorded in a ledger.
"""

__version__ = "0.1.0"
