"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Modules ending in ``_sql`` hold DuckDB SQL reference implementations of the corresponding jobs;
the tests compare the two.
"""
