"""Batch jobs.

Every job takes a session and a ``source`` (a directory of Parquet tables or a database) and returns
a DataFrame. Jobs that write tables also take a ``target`` directory, which defaults to scratch
space. Each ``*_sql`` module is a plain DuckDB SQL reference implementation of the corresponding
job module, and defines the exact results that the tests expect.
"""
