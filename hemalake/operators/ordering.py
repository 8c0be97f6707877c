"""Window functions over groups that are too large for one task.

A standard window sorts a whole group in one task. Here each group is range-partitioned instead. The window
runs within each range, and cross-range state comes from one summary row per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.functions.literals import quoted
from hemalake.operators.lookup import Lookup
from hemalake.runtime import materialize

ROWS_PER_RANGE_SETTING = "spark.hemalake.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 200_000
MAX_RANGES = 10_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RangedOrder:
    """Sort order within each group: by the ``ranges`` column, then ``order``, then ``ties`` ascending.

    ``ranges`` is None when the row count is known to be small enough for standard windows.
    """

    group: Sequence[str]
    ranges: str | None
    order: str
    descending: bool = False
    ties: str | None = None

    def with_running_sums(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``<column>_running``, the inclusive cumulative sum, and ``<column>_total``, the group total."""
        running_exprs = {
            name: f"sum({name}) {self._within(_CUMULATIVE_FRAME)}" for name in columns
        }
        if self.ranges is None:
            return df.selectExpr(
                "*",
                *(f"{running_exprs[name]} AS {name}_running" for name in columns),
                *(
                    f"sum({name}) {self._within(_UNBOUNDED_FRAME)} AS {name}_total"
                    for name in columns
                ),
            )
        joined_df = self._with_range_summaries(
            df,
            *(
                f"sum(sum({name})) {self._across(_PRECEDING_FRAME)} AS {name}_running"
                for name in columns
            ),
            *(
                f"sum(sum({name})) {self._across(_UNBOUNDED_FRAME)} AS {name}_total"
                for name in columns
            ),
        )
        return joined_df.withColumns(
            {
                f"{name}_running": F.expr(
                    f"coalesce({name}_running, 0) + {running_exprs[name]}"
                )
                for name in columns
            }
        )

    def with_next(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``<column>_next``, the next row's value. Requires a non-null column and an order without ties."""
        output_col = f"{column}_next"
        lead_expr = f"lead({column}) {self._within()}"
        if self.ranges is None:
            return df.withColumn(output_col, F.expr(lead_expr))
        first_value_expr = (
            f"{'max_by' if self.descending else 'min_by'}({column}, {self.order})"
        )
        joined_df = self._with_range_summaries(
            df, f"lead({first_value_expr}) {self._across()} AS {output_col}"
        )
        return joined_df.withColumn(
            output_col, F.expr(f"coalesce({lead_expr}, {output_col})")
        )

    def with_running_max(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``<column>_max``, the running maximum up to and including each row."""
        output_col = f"{column}_max"
        running_max_expr = f"max({column}) {self._within(_CUMULATIVE_FRAME)}"
        if self.ranges is None:
            return df.withColumn(output_col, F.expr(running_max_expr))
        preceding_max_expr = (
            f"max(max({column})) {self._across(_PRECEDING_FRAME)} AS {output_col}"
        )
        joined_df = self._with_range_summaries(df, preceding_max_expr)
        return joined_df.withColumn(
            output_col, F.expr(f"greatest({running_max_expr}, {output_col})")
        )

    def _with_range_summaries(self, df: DataFrame, *agg_exprs: str) -> DataFrame:
        keys = [*self.group, self.ranges]
        range_summaries = materialize(
            df.groupBy(*map(quoted, keys)).agg(*map(F.expr, agg_exprs))
        )
        return Lookup.measured(range_summaries).join(df, keys)

    def _within(self, frame: str = "") -> str:
        keys = [*self.group, self.ranges] if self.ranges else self.group
        return self._window(
            keys, self.order, f", {quoted(self.ties)} {frame}" if self.ties else frame
        )

    def _across(self, frame: str = "") -> str:
        return self._window(self.group, self.ranges, frame)

    def _window(self, keys: Sequence[str], order_by: str, suffix: str) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
        )
        return f"OVER ({partition_clause} ORDER BY {order_by} {'DESC' if self.descending else 'ASC'} {suffix})"


def order_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    descending: bool = False,
    ties: str | None = None,
) -> tuple[DataFrame, RangedOrder]:
    """Prepare a DataFrame for windows ordered by ``value_col``. It should be pre-aggregated so few rows share a value.

    Returns the materialized DataFrame and its sort order. Range boundaries are approximate quantiles, so ranges
    are roughly balanced for any distribution. The exact boundaries do not affect the results.
    """
    df = materialize(df)
    n_ranges = min(
        math.ceil(df.count() / get_rows_per_range(df.sparkSession)), MAX_RANGES
    )
    if n_ranges <= 1:
        return df, RangedOrder(group_cols, None, value_col, descending, ties)
    quantiles = df.approxQuantile(
        value_col, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    boundaries = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=boundaries, inputCol=value_col, outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(df), RangedOrder(
        group_cols, "_range", value_col, descending, ties
    )


def get_rows_per_range(spark: SparkSession) -> int:
    """Return the target number of rows from one group for a single task."""
    return int(spark.conf.get(ROWS_PER_RANGE_SETTING, str(DEFAULT_ROWS_PER_RANGE)))
