"""Predefined queries that take a session and a directory of Parquet tables and return a DataFrame.

The input directory is never modified. Queries write any output to a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL,
which the tests use as the reference for expected results.
"""
