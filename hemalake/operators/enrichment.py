"""Left joins that enrich rows with dimension columns, using a numeric code or names as the join key.

Unmatched rows are kept once, and duplicate dimension keys produce one output row per match. Joins are null-safe
by default, so null keys match each other; pass ``match_nulls=False`` for standard SQL semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hemalake.operators.cleaning import coerce_numeric, normalize_text
from hemalake.operators.columns import require_columns, select_present
from hemalake.operators.lookup import Lookup


def prepare_dimension(
    dimension_df: DataFrame,
    code_columns: Sequence[str],
    name_columns: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Validate and select the listed columns, cast codes to double and normalize names. No rows are dropped."""
    columns = [*code_columns, *name_columns, *attributes]
    selected_df = select_present(
        require_columns(dimension_df, columns, "The dimension"), columns
    )
    return normalize_text(coerce_numeric(selected_df, code_columns), name_columns)


def enrich_by_code(
    df: DataFrame,
    dimension: Lookup,
    key: str,
    dimension_key: str,
    attributes: Sequence[str],
    match_nulls: bool = True,
) -> DataFrame:
    """Join on a numeric code, so that '043101' matches '43101.0'. The join key is returned as a double."""
    normalized_df = coerce_numeric(require_columns(df, [key]), [key])
    lookup = dimension.reduced(
        lambda dimension_df: dimension_df.select(dimension_key, *attributes)
    )
    return lookup.join(normalized_df, {key: dimension_key}, match_nulls=match_nulls)


def enrich_by_name(
    df: DataFrame,
    dimension: Lookup,
    keys: Sequence[str],
    dimension_keys: Sequence[str],
    attributes: Sequence[str],
    match_nulls: bool = True,
) -> DataFrame:
    """Join on names, ignoring case and surrounding whitespace. The join keys are returned normalized."""
    normalized_df = normalize_text(require_columns(df, keys), keys)
    lookup = dimension.reduced(
        lambda dimension_df: dimension_df.select(*dimension_keys, *attributes)
    )
    return lookup.join(
        normalized_df,
        dict(zip(keys, dimension_keys, strict=True)),
        match_nulls=match_nulls,
    )
