"""Batch jobs and reports.

Each module provides functions that operate on DataFrames, and ``(spark, data_dir)`` entry points
that run them on a directory of the standard input tables. A companion ``*_sql`` module contains
independent DuckDB SQL reference queries that the tests compare results against.
"""
