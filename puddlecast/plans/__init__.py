"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. They
never modify the data directory.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries, and the tests compare their results.
"""
