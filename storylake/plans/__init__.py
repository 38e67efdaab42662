"""Batch jobs and queries, with one package per domain.

In each package, the core logic takes DataFrames and paths. ``queries`` binds it to a directory of
input tables as functions of ``(spark, data_dir)``, and ``sql`` holds the equivalent DuckDB queries
that the tests use as a reference.
"""
