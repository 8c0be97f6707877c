"""Data-quality profiling.

Each operator takes DataFrames of any schema with a ``source_name`` column, and reports per source.
Each DataFrame is reduced separately before the union, so no source is padded with another's columns.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemalake.functions.literals import constant_array, quoted
from hemalake.operators.cleaning import dedup_rows
from hemalake.operators.columns import select_features
from hemalake.operators.quantiles import summarize_values
from hemalake.operators.unions import union_sources

SOURCE = "source_name"


def source_inventory(
    sources: Iterable[DataFrame], exclude_cols: Collection[str] = ()
) -> DataFrame:
    """Return each source's row and column counts, with its column names and types in schema order."""

    def summarize_source(df: DataFrame) -> DataFrame:
        columns = _data_columns(df, exclude_cols)
        return df.groupBy(SOURCE).agg(
            F.count("*").alias("n_rows"),
            F.lit(len(columns)).alias("n_columns"),
            F.lit("|".join(columns)).alias("header"),
            F.lit(
                "|".join(dtype for name, dtype in df.dtypes if name in columns)
            ).alias("types"),
        )

    return union_sources(map(summarize_source, sources))


def duplicate_counts(sources: Iterable[DataFrame]) -> DataFrame:
    """Count the total, distinct and duplicate rows in each source."""
    deduped_df = union_sources(
        dedup_rows(df, "n_copies", then_drop=_data_columns(df)) for df in sources
    )
    return deduped_df.groupBy(SOURCE).agg(
        F.expr("sum(n_copies) AS n_rows"),
        F.expr("count(*) AS n_distinct"),
        F.expr("sum(n_copies) - count(*) AS n_duplicates"),
    )


def null_rates(
    sources: Iterable[DataFrame], exclude_cols: Collection[str] = ()
) -> DataFrame:
    """Return the null count and percentage for every column of every source."""

    def count_non_nulls(df: DataFrame) -> DataFrame:
        columns = _data_columns(df, exclude_cols)
        return df.groupBy(SOURCE).agg(
            F.count("*").alias("n_rows"),
            constant_array(columns, "string").alias("column_name"),
            F.expr(f"{_column_array_sql('count({})', columns)} AS n_filled"),
        )

    return (
        union_sources(map(count_non_nulls, sources))
        .selectExpr(SOURCE, "n_rows", "inline(arrays_zip(column_name, n_filled))")
        .selectExpr(SOURCE, "column_name", "n_rows", "n_rows - n_filled AS n_null")
        .selectExpr("*", "100 * n_null / n_rows AS null_pct")
    )


def top_null_columns(rates_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each source's ``k`` columns with the most nulls, given `null_rates` output. Ties are broken by name."""
    null_count_window = Window.partitionBy(SOURCE).orderBy(
        F.desc("n_null"), "column_name"
    )
    rank = F.row_number().over(null_count_window).alias("rank_no")
    return rates_df.select(SOURCE, rank, "column_name", "null_pct").filter(
        F.col("rank_no") <= k
    )


def top_label_values(
    sources: Iterable[DataFrame], candidate_cols: Sequence[str], k: int = 3
) -> DataFrame:
    """Return the ``k`` most frequent values, including null, of the first candidate column present in each source."""

    def select_label(df: DataFrame) -> DataFrame:
        column = next(
            (quoted(name) for name in candidate_cols if name in df.columns), "NULL"
        )
        return df.selectExpr(SOURCE, f"string({column}) AS value")

    counts = (
        union_sources(map(select_label, sources))
        .groupBy(SOURCE, "value")
        .agg(F.count("*").alias("n_rows"))
    )
    # Aggregate the totals separately: a window sum would pull all values of a source into one task,
    # whereas Spark limits a rank-only window to k rows per task before the shuffle.
    totals = counts.groupBy(SOURCE).agg(F.sum("n_rows").alias("n_total"))
    frequency_window = Window.partitionBy(SOURCE).orderBy(
        F.desc("n_rows"), F.asc_nulls_last("value")
    )
    return (
        counts.withColumn("rank_no", F.row_number().over(frequency_window))
        .filter(F.col("rank_no") <= k)
        .join(totals.hint("merge"), SOURCE)
        .selectExpr(
            SOURCE, "rank_no", "value", "n_rows", "100 * n_rows / n_total AS pct"
        )
    )


def class_balance(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count and proportion of each label per group, treating null as a separate label."""
    counts = df.groupBy(*group_cols, label_col).agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*group_cols))
    )


def describe_numeric(sources: Iterable[DataFrame]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    return summarize_values(
        _unpivot_numeric(sources), [SOURCE, "column_name"], "value"
    ).selectExpr(
        SOURCE,
        "column_name",
        "n_values",
        "mean_value",
        "sqrt(try_divide(squared_deviations, n_values - 1)) AS std_dev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def approximate_quartiles(
    sources: Iterable[DataFrame], rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of every numeric column in one scan, shuffling only mergeable sketches."""
    # Use a fifth of the error budget, because merging many sketches loosens the error bound.
    accuracy = round(5 / rank_error)
    return (
        _unpivot_numeric(sources)
        .dropna(subset=["value"])
        .groupBy(SOURCE, "column_name")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"percentile_approx(value, array(0.25, 0.5, 0.75), {accuracy}) AS estimates"
            ),
        )
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            SOURCE, "column_name", "25 * (position + 1) AS pct", "n_values", "estimate"
        )
    )


def approximate_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each string column in one DataFrame.

    The HyperLogLog sketches have 2^15 registers, for a standard error of 0.6%.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    # Sketches ignore empty strings, hence the prefix. The estimate of an unmerged sketch depends on
    # row order, so union each sketch with itself to make it deterministic.
    sketch = "hll_sketch_agg(concat('.', {0}), 15)"
    estimates = _column_array_sql(
        f"hll_sketch_estimate(hll_union({sketch}, {sketch}))", string_cols
    )
    return df.agg(
        constant_array(string_cols, "string").alias("column_name"),
        F.expr(f"{_column_array_sql('count({})', string_cols)} AS n_values"),
        F.expr(f"{estimates} AS approx_distinct"),
    ).selectExpr("inline(arrays_zip(column_name, n_values, approx_distinct))")


def _data_columns(df: DataFrame, exclude_cols: Collection[str] = ()) -> list[str]:
    return [name for name in df.columns if name != SOURCE and name not in exclude_cols]


def _column_array_sql(template: str, columns: Sequence[str]) -> str:
    return f"array({', '.join(template.format(quoted(name)) for name in columns)})"


def _unpivot_numeric(sources: Iterable[DataFrame]) -> DataFrame:
    """Unpivot the numeric columns into ``(source_name, column_name, value)`` rows."""

    def unpivot(df: DataFrame) -> DataFrame:
        numeric_cols = select_features(df, SOURCE).numeric
        return df.select(
            SOURCE,
            constant_array(numeric_cols, "string").alias("column_name"),
            F.expr(
                f"CAST({_column_array_sql('double({})', numeric_cols)} AS array<double>) AS value"
            ),
        ).selectExpr(SOURCE, "inline(arrays_zip(column_name, value))")

    return union_sources(map(unpivot, sources))
