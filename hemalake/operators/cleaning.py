"""Operators for type casting, filtering, labeling and deduplication."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemalake.functions.hashing import row_fingerprint
from hemalake.functions.literals import quoted
from hemalake.functions.text import (
    first_matching_label,
    infer_type,
    normalize_name,
    to_number,
)

_SPARK_TYPES = {"integer": "bigint", "float": "double", "text": "string"}
# Each deduplication task holds its distinct rows in memory.
ROWS_PER_TASK = 250_000
# A row is a hot key if its duplicates make up a fifth of a task's rows, as estimated from a sample.
SAMPLE_PER_TASK, CROWDED_SAMPLE = 100, 20


def infer_types(table: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values, inferred in a single pass."""
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    types = infer_types_by_group(table, string_columns)
    return table.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for (name,), dtype in types.items()}
    )


def infer_types_by_group(
    table: DataFrame, texts: Sequence[str], group_by: Sequence[str] = ()
) -> dict[tuple, str]:
    """Infer the SQL type of each column in ``texts`` per group, keyed by the group values and column name.

    The result is collected to the driver, so the number of groups should be small.
    """
    if not texts:
        return {}
    exploded_df = table.selectExpr(
        *group_by,
        f"posexplode(array({', '.join(map(quoted, texts))})) AS (place, cell)",
    )
    inferred_types = (
        exploded_df.groupBy(*group_by, "place").agg(infer_type(F.col("cell"))).collect()
    )
    return {
        (*group, texts[position]): _SPARK_TYPES[dtype]
        for *group, position, dtype in inferred_types
    }


def coerce_numeric(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the listed columns to double, skipping missing columns. Non-numeric strings and NaN become null."""
    return table.withColumns(
        {
            name: (
                to_number(F.col(quoted(name)))
                if dtype == "string"
                else F.expr(f"nanvl(double({quoted(name)}), NULL)")
            )
            for name, dtype in table.dtypes
            if name in columns
        }
    )


def normalize_text(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uppercase the column values and trim leading and trailing whitespace."""
    return table.withColumns(
        {name: normalize_name(F.expr(f"string({quoted(name)})")) for name in columns}
    )


def convert_units(
    table: DataFrame, column: str, unit_column: str, factors: Mapping[str, float]
) -> DataFrame:
    """Multiply each value by its unit's factor. An unknown unit or a missing unit column leaves it unchanged."""
    if unit_column not in table.columns:
        return table
    factor_exprs = (
        F.when(F.col(unit_column) == unit, factor) for unit, factor in factors.items()
    )
    return table.withColumn(column, F.col(column) * F.coalesce(*factor_exprs, F.lit(1)))


def derive_label(
    table: DataFrame, column: str, rules: Sequence[tuple[str, int]], label: str
) -> DataFrame:
    """Add a label from the first rule that matches a text column. If the column is missing, all labels are null."""
    text = F.col(column) if column in table.columns else F.lit(None)
    return table.withColumn(label, first_matching_label(text.cast("string"), rules))


def age_filter(table: DataFrame, column: str, max_value: float) -> DataFrame:
    """Keep rows with a numeric age of at most ``max_value``. There is no lower bound."""
    return coerce_numeric(table, [column]).filter(F.col(column) <= max_value)


def range_filter(table: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows with a numeric value in ``[low, high]``. If the column is missing, return the table unchanged."""
    if column not in table.columns:
        return table
    return coerce_numeric(table, [column]).filter(F.col(column).between(low, high))


def drop_unlabeled(table: DataFrame, label: str) -> DataFrame:
    """Drop rows without a label. Missing features are left for imputation."""
    return table.dropna(subset=[label])


def drop_incomplete_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any listed column. Columns not in the table are ignored."""
    return table.dropna(
        subset=[quoted(name) for name in columns if name in table.columns]
    )


def dedup_rows(
    table: DataFrame,
    count_column: str | None = None,
    then_drop: Collection[str] = (),
    measure: bool = True,
) -> DataFrame:
    """Deduplicate on all columns using null-safe equality, optionally adding each row's occurrence count.

    The table is counted and, if large, hash-partitioned so that no task holds much more than `ROWS_PER_TASK` rows.
    Heavily duplicated rows are aggregated before the shuffle, so each task emits them only once. For a table that
    is expensive to rescan, ``measure=False`` skips the count and uses this map-side aggregation for all rows.
    Columns in ``then_drop`` are compared but not returned, so they are shuffled as a single SHA-256 digest.
    """
    drop_schema = StructType(
        [field for field in table.schema if field.name in then_drop]
    )

    def hash_dropped_columns(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_digest", row_fingerprint(drop_schema)).drop(
                *drop_schema.names
            )
            if drop_schema
            else df
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        groups = df.groupBy(*map(quoted, df.columns))
        distinct_df = (
            df.distinct()
            if count_column is None
            else groups.agg(F.count("*").alias(count_column))
        )
        return distinct_df.drop("_digest") if drop_schema else distinct_df

    if table.isStreaming or not measure or (n_rows := table.count()) <= ROWS_PER_TASK:
        return deduplicate(hash_dropped_columns(table))
    n_tasks = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        table.sparkSession.sparkContext.defaultParallelism,
    )
    row_hash = F.hash(*map(quoted, table.columns))
    sample_counts_df = (
        table.sample(SAMPLE_PER_TASK / ROWS_PER_TASK, 0).groupBy(row_hash).count()
    )
    hot_keys = [
        row[0]
        for row in sample_counts_df.filter(F.col("count") >= CROWDED_SAMPLE).collect()
    ]
    unskewed_df = table.filter(~row_hash.isin(hot_keys)) if hot_keys else table
    deduped_df = deduplicate(
        hash_dropped_columns(unskewed_df.withColumn("_pile", row_hash)).repartition(
            n_tasks, "_pile"
        )
    ).drop("_pile")
    return (
        deduped_df.union(
            deduplicate(hash_dropped_columns(table.filter(row_hash.isin(hot_keys))))
        )
        if hot_keys
        else deduped_df
    )
