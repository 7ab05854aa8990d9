"""Ready-to-run queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query runs the library's jobs on the tables in a data directory. Queries that write use
``output_dir`` if given, or a scratch directory otherwise, and return the data read back. Where a
query can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and
the tests compare the two results.
"""
