"""Column selection, renaming and validation. These operators only inspect the schema and trigger no Spark jobs.

Column names are matched case-sensitively, although Spark itself is case-insensitive.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


class LeakageError(ValueError):
    """Raised when training or evaluation data would leak the label."""


class FeatureRoles(NamedTuple):
    numeric: list[str]
    categorical: list[str]


def require_columns(
    df: DataFrame, required: Sequence[str], description: str = "The table"
) -> DataFrame:
    """Return ``df``, or raise `MissingColumnsError` listing all missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing)}"
        )
    return df


def forbid_columns(
    df: DataFrame, forbidden: Collection[str], description: str = "The table"
) -> DataFrame:
    """Return ``df``, or raise `LeakageError` if it contains a forbidden column (case-insensitive)."""
    forbidden_lower = {name.lower() for name in forbidden}
    leaking_columns = [name for name in df.columns if name.lower() in forbidden_lower]
    if leaking_columns:
        raise LeakageError(
            f"{description} holds columns that leak the label: {', '.join(leaking_columns)}"
        )
    return df


def harmonize_headers(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring mapping entries for columns that do not exist."""
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def select_present(
    df: DataFrame, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Select the listed columns that exist, in the order given."""
    require_columns(df, required)
    return _select_by_position(df, [name for name in columns if name in df.columns])


def prune_columns(df: DataFrame, columns_to_drop: Collection[str]) -> DataFrame:
    """Drop the listed columns if they exist."""
    return _select_by_position(
        df, [name for name in df.columns if name not in columns_to_drop]
    )


def drop_id_columns(
    df: DataFrame, prefixes: Sequence[str], names: Collection[str]
) -> DataFrame:
    """Drop identifier columns, matched by exact name or by a prefix of the lowercased name."""
    prefixed_columns = [
        name for name in df.columns if name.lower().startswith(tuple(prefixes))
    ]
    return prune_columns(df, {*names, *prefixed_columns})


def drop_leaking_columns(
    df: DataFrame,
    label: str,
    forbidden: Collection[str],
    suspect_substrings: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Drop the forbidden columns, then verify that none remain and that the label column is present.

    Returns the DataFrame and any non-label columns whose names contain a suspect substring. Those columns are
    kept, and a warning is logged.
    """
    pruned_df = prune_columns(df, forbidden)
    require_columns(
        forbid_columns(pruned_df, forbidden, "The dataset"), [label], "The dataset"
    )
    suspect_columns = [
        name
        for name in pruned_df.columns
        if name != label
        and any(substring in name.lower() for substring in suspect_substrings)
    ]
    if suspect_columns:
        log.warning(
            "These columns are kept, but their names suggest the label: %s",
            ", ".join(suspect_columns),
        )
    return pruned_df, suspect_columns


def select_features(
    df: DataFrame, label: str, ignored: Collection[str] = ()
) -> FeatureRoles:
    """Classify feature columns as numeric or categorical by data type. Columns of other types are excluded."""
    fields = [
        field
        for field in df.schema
        if field.name != label and field.name not in ignored
    ]
    return FeatureRoles(
        numeric=[
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ],
        categorical=[
            field.name for field in fields if isinstance(field.dataType, StringType)
        ],
    )


def _select_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by position to avoid ambiguity between names that differ only in case."""
    columns = df.columns
    if list(names) == columns:
        return df
    positional_df = df.toDF(*(f"_{position}" for position in range(len(columns))))
    return positional_df.selectExpr(
        *(f"_{columns.index(name)}" for name in names)
    ).toDF(*names)
