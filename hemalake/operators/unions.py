"""Unions of DataFrames whose columns differ in order, presence or type."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.functions.literals import quoted
from hemalake.operators.columns import select_present


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A column that is a string in any input is cast to string in all of them. Otherwise Spark would cast the
    strings to the other type and fail on unparseable values.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is no table to stack.")
    dtypes_by_col = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            dtypes_by_col[name].add(dtype)
    mixed_type_cols = [
        name
        for name, dtypes in dtypes_by_col.items()
        if "string" in dtypes and len(dtypes) > 1
    ]

    def widen_types(df: DataFrame) -> DataFrame:
        casts = {
            name: F.col(quoted(name)).cast("string")
            for name in mixed_type_cols
            if name in df.columns
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(widen_types, dfs),
    )


def union_common(dfs: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union DataFrames with different schemas, selecting whichever of ``columns`` each one has."""
    return select_present(
        union_sources(select_present(df, columns) for df in dfs), columns
    )


def diff_row_counts(
    before_df: DataFrame, after_df: DataFrame, count_col: str
) -> DataFrame:
    """Return the rows whose occurrence count changed, with the signed difference in ``count_col``.

    Rows are matched one for one using null-safe equality. Counts are pre-aggregated before the shuffle, and string
    columns are shuffled as one concatenated string to avoid per-column padding and offsets. If no rows can match,
    because one input is empty or is never null in a column that the other lacks, the shuffle is skipped and each
    occurrence is returned as a separate row.
    """
    signed_df = union_sources(
        [
            after_df.withColumn(count_col, F.lit(1)),
            before_df.withColumn(count_col, F.lit(-1)),
        ]
    )
    if not (_may_occur_in(before_df, after_df) and _may_occur_in(after_df, before_df)):
        return signed_df.withColumn(count_col, F.col(count_col).cast("bigint"))
    string_cols = [name for name, dtype in signed_df.dtypes if dtype == "string"]
    other_cols = (
        quoted(name)
        for name in signed_df.columns
        if name not in (*string_cols, count_col)
    )
    escaped = (
        F.expr(f"nvl(replace(replace({quoted(name)}, '%', '%p'), '|', '%b'), '%')")
        for name in string_cols
    )
    counts = signed_df.groupBy(
        F.concat_ws("|", *escaped).alias("_texts"), *other_cols
    ).agg(F.sum(count_col).alias(count_col))
    changed_df = counts.filter(F.col(count_col) != 0).withColumn(
        "_texts", F.split("_texts", r"\|")
    )
    unescaped = (
        f"replace(replace(nullif(_texts[{i}], '%'), '%b', '|'), '%p', '%')"
        for i in range(len(string_cols))
    )
    return changed_df.withColumns(
        dict(zip(string_cols, map(F.expr, unescaped)))
    ).select(*map(quoted, signed_df.columns))


def _may_occur_in(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether any row of ``df`` is null in all the columns missing from ``other_df``."""
    other_cols = {name.lower() for name in other_df.columns}
    null_checks = [
        f"{quoted(name)} IS NULL"
        for name in df.columns
        if name.lower() not in other_cols
    ]
    return not df.filter(" AND ".join(null_checks) or "true").isEmpty()
