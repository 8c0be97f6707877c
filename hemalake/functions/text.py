"""Parse numbers, names and labels from free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate before casting, since Spark also accepts "12d", "12f", "NaN" and hexadecimal.
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a number in decimal or scientific notation, ignoring surrounding spaces."""
    return text.rlike(_DECIMAL)


def to_number(text: Column) -> Column:
    """Cast numeric text to a double, returning null for invalid input."""
    return F.when(is_number(text), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Cast digits with an optional sign to a 64-bit integer, returning null for invalid input."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def infer_type(text: Column) -> Column:
    """Build an aggregate that infers the narrowest type for a group's values: 'integer', 'float' or 'text'.

    Nulls widen 'integer' to 'float'. Empty groups default to 'text'.
    """
    # Every character that can start a number sorts before ':', so most words skip regex matching.
    type_rank = (
        F.when(text >= ":", 3)
        .when(to_integer(text).isNotNull(), 1)
        .when(~is_number(text), 3)
        .otherwise(2)
    )
    return F.elt(
        F.coalesce(F.max(type_rank), F.lit(3)),
        F.lit("integer"),
        F.lit("float"),
        F.lit("text"),
    )


def normalize_name(name: Column) -> Column:
    """Uppercase a name and trim Unicode whitespace, preserving accents and internal spaces."""
    return F.upper(F.regexp_replace(name, _OUTER_WHITE_SPACE, ""))


def first_matching_label(text: Column, rules: Sequence[tuple[str, int]]) -> Column:
    """Return the label of the first ``(substring, label)`` rule matching the uppercased text, or null."""
    upper_text = F.upper(text)
    return F.coalesce(
        *(F.when(upper_text.contains(substring), label) for substring, label in rules)
    )
