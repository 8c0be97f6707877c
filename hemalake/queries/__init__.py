"""Predefined queries over a directory of registry tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write files default to a new
directory under ``spark.checkpoint.dir``. Each ``_sql`` module holds the DuckDB SQL equivalents of the
corresponding query module, which the tests use as reference implementations.
"""
