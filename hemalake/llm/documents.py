"""Shared Spark helpers for processing text in Arrow batches and joining results back to documents."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemalake.llm import bloom

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**18


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Return the join key for results. It is never null and is shared only by rows with the same id and text."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row_key")


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the batch size."""
    _limit_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _reuse_freed_memory()
        return func(batches)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each record batch. It must yield the columns of each output batch in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return map_partitions(df, process_partition, schema)


def batch_function(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[pa.Array], Sequence]],
    ddl: str,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps one column to a struct. Other columns stay in the JVM.

    ``func_factory`` is called once per task and returns a function that maps a batch to the struct's fields.
    """
    _limit_batch_size(spark)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _reuse_freed_memory()
        func = func_factory()
        for batch in batches:
            yield pa.record_batch(
                list(func(batch)), schema=arrow_schema
            ).to_struct_array()

    return F.arrow_udf(process_partition, schema)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is computed once per row."""
    tmp_col = unused_column_name(docs)
    df = docs.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left-join the documents to checkpointed ``results`` that have at most one row per ``row_key``.

    ``build_output`` takes a document's result struct (null if unmatched) and returns a struct of columns to add.
    Results grow with the corpus, so they are never broadcast. The text is shuffled only if it is used downstream.
    """
    join_key = unused_column_name(docs)
    keyed_docs = docs.withColumn(join_key, row_key())
    result_col = unused_column_name(keyed_docs)
    keyed_results = results.hint("merge").select(
        F.col("row_key").alias(join_key), F.struct("*").alias(result_col)
    )
    joined = keyed_docs.join(
        keyed_results, keyed_docs[join_key] == keyed_results[join_key], "left"
    )
    return with_struct_fields(joined, build_output(F.col(result_col))).drop(
        join_key, result_col
    )


def join_sparse_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Like `join_results`, but for sparse results: an extra scan lets most documents skip the join and its shuffle."""
    candidates, unmatched = bloom.split_by_keys(
        docs, F.col("doc_id").cast("bigint"), results.select("row_key.doc_id")
    )
    null_result = F.lit(None).cast(results.schema)
    return join_results(candidates, results, build_output).union(
        with_struct_fields(unmatched, build_output(null_result))
    )


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in itertools.count() if (name := f"_held_{i}") not in existing_names
    )


def _reuse_freed_memory() -> None:
    """Allocate and free a large block so the C allocator retains that much memory, avoiding per-batch page faults."""
    np.empty(31 * 2**20, np.uint8)


def _limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since tasks use dozens of bytes per input byte.

    Spark reads the setting at execution time, so it must stay set on the session and also affects later queries.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
