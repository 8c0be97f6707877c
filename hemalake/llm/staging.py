"""Temporary staging of intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hemalake.runtime import settle
from hemalake.sources.folders import glob_escaped, temporary_folder

__all__ = ["settle", "staged"]


@contextmanager
def staged(table: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as Parquet for the duration of the ``with`` block.

    Results needed after the block must be materialized with ``settle`` inside it.
    """
    spark = table.sparkSession
    with temporary_folder(spark, "staged") as folder:
        table.write.parquet(folder)
        yield spark.read.schema(table.schema).parquet(glob_escaped(folder))
