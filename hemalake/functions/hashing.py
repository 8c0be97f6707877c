"""Row fingerprints and deterministic pseudo-random values.

Random values are derived by hashing a row key. Unlike ``rand()``, they are stable across task retries
and changes in row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampType,
)

from hemalake.functions.literals import quoted

FINGERPRINT = "fingerprint"


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Return a 64-bit hash of the key. Different salts produce independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform_index(key: Column | str, size: int, seed: int, salt: str) -> Column:
    """Hash the key to a uniformly distributed integer from 0 to ``size - 1``."""
    return F.pmod(seeded_hash(key, seed, salt), F.lit(size))


def uniform_fraction(key: Column | str, seed: int, salt: str) -> Column:
    """Hash the key to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(key, seed, salt), 11) / float(2**53)


def row_fingerprint(schema: StructType) -> Column:
    """Return the 32-byte SHA-256 digest of a flat row, independent of column order."""
    fields = sorted(schema.fields, key=lambda field: field.name)
    return F.expr(
        f"unhex(sha2(concat_ws('|', {', '.join(map(_length_prefixed_sql, fields))}), 256))"
    )


def _length_prefixed_sql(field: StructField) -> str:
    """Build SQL for a field's byte length and string value. Nulls are encoded as length -1 with no value."""
    value_sql = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        value_sql = f"unix_micros({value_sql})"
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        value_sql = f"{value_sql} + 0.0D"
    return (
        f"string(coalesce(octet_length(string({value_sql})), -1)), string({value_sql})"
    )
