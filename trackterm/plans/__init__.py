"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query passes the directory's tables to operators and jobs. Any output is written to a new scratch path in the shared
directory. Where a query can be expressed in SQL, an accompanying constant holds the reference DuckDB query that the
tests compare its result against.
"""
