"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without running the query. The plan may still change at runtime."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual, expected) -> None:
    """Assert that column names, types and rows match. Accepts Spark DataFrames and DuckDB relations."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_schema_signature(actual) == _get_schema_signature(
        expected
    ), f"{_get_schema_signature(actual)} != {_get_schema_signature(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"The nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"The column {name} differs"


def _to_arrow(table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else pa.table(table)


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot misalign the rows being compared."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
