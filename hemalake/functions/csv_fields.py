"""Parse CSV records whose field count is unknown at planning time, which rules out ``from_csv``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemalake.functions.literals import constant_array

# Missing-value markers used by spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers ensure linear-time matching and avoid stack overflows on long fields.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_QUOTED_TEXT = f'{_OPEN_QUOTE}"'


def nullify_missing(field: Column) -> Column:
    """Replace empty strings and exact matches of a missing-value marker with null."""
    return F.when(
        ~F.array_contains(constant_array(MISSING_MARKERS, "string"), field), field
    )


def nullify_missing_sql(field: str) -> str:
    """Return the SQL equivalent of `nullify_missing`, so a wide projection can be sent to the JVM in one call."""
    return f"if({field} IN {MISSING_MARKERS}, NULL, {field})"


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted, untrimmed fields. Most records have no quotes and use a plain split."""
    unquoted_fields = F.transform(split_raw_fields(record, separator), _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(
        F.split(record, re.escape(separator))
    )


def split_raw_fields(record: Column, separator: str) -> Column:
    escaped_separator = re.escape(separator)
    field_pattern = f"{escaped_separator}((?:{_QUOTED_TEXT})?+[^{escaped_separator}]*+)"
    return F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(field_pattern), 1
    )


def is_well_quoted(record: Column, separator: str) -> Column:
    """Check that every quoted field closes immediately before a separator or the end of the record."""
    field_pattern = _valid_field_pattern(separator)
    return ~record.contains('"') | record.rlike(
        rf"\A{field_pattern}(?:{re.escape(separator)}{field_pattern})*+\z"
    )


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Check whether a record's first line is a valid CSV prefix ending in an unclosed quoted field."""
    return line.rlike(
        rf"\A(?:{_valid_field_pattern(separator)}{re.escape(separator)})*+{_OPEN_QUOTE}\z"
    )


def _valid_field_pattern(separator: str) -> str:
    return f'(?:{_QUOTED_TEXT}|(?!")[^{re.escape(separator)}]*+)'


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
