"""Predefined queries that take a SparkSession and a wallet data directory and return a DataFrame.

A plan runs the library's jobs and analytics on the wallet tables with default settings. It never
modifies its input. Any output is written to a new directory under ``spark.checkpoint.dir``, and
the result is read back from there.

Where a plan can be expressed in plain SQL, a sibling ``*_sql`` module provides a DuckDB reference
query, and the tests verify that both return the same rows.
"""
