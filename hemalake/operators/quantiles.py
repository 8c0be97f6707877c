"""Exact summary statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. These statistics use
cumulative counts of the distinct values instead, which keeps the computation distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.operators.ordering import order_by_value


def summarize_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Compute per-group statistics for a double column, counting each input row as ``weight`` observations.

    Columns: ``n_values``, ``n_missing``, ``mean_value``, ``squared_deviations`` (sum of squares about the mean),
    ``min_value``, the linearly interpolated quartiles ``p25``, ``p50`` and ``p75``, and ``max_value``.
    """
    counts = df.groupBy(*group_cols, F.col(value_col).alias("x")).agg(
        F.expr(f"sum({weight}) AS n_rows")
    )
    weighted_df = counts.selectExpr(
        "*", "if(x IS NULL, 0, n_rows) AS n", "x * n_rows AS mass"
    )
    ranged_df, order = order_by_value(weighted_df, group_cols, "x")
    agg_exprs = (
        "sum(n) AS n_values",
        "sum(n_rows - n) AS n_missing",
        "try_divide(sum(mass), sum(n)) AS mean_value",
        "if(min(x) = max(x), 0, sum(n * pow(x - try_divide(mass_total, n_total), 2))) AS squared_deviations",
        "min(x) AS min_value",
        *(
            f"{_quantile_sql(percentile / 100)} AS p{percentile}"
            for percentile in (25, 50, 75)
        ),
        "max(x) AS max_value",
    )
    return (
        order.with_running_sums(ranged_df, "n", "mass")
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def _quantile_sql(quantile: float) -> str:
    """Build SQL that interpolates the sorted observations at zero-based position ``quantile * (n - 1)``."""
    position = f"({quantile}D * (n_total - 1))"
    lower = f"min(if(n_running > floor({position}), x, NULL))"
    upper = f"min(if(n_running > ceil({position}), x, NULL))"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"
