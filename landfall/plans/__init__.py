"""Built-in jobs. Each is a function ``(spark, data_dir) -> DataFrame`` over the tables in ``data_dir``.

Jobs that write output take a ``root`` path, which defaults to a new folder under ``spark.checkpoint.dir``.
The accompanying ``.sql`` files contain equivalent DuckDB queries, and the tests compare the results.
"""
