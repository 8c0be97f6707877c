"""Column expressions for processing words, lines and spans within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def total(items: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum ``func`` over the elements of an array."""
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return running sums or maxima of non-negative integers in O(n log n), doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def get_levels(items: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1)

    return let(numbers, lambda items: F.aggregate(get_levels(items), items, scan_step))
