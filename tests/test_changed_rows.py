"""Tests for row-level diffs between two tables and their shuffle behavior."""

import itertools
import re
from collections import Counter

from hemalake.operators.unions import diff_row_counts
from hemalake.runtime import create_small_dataframe
from tests.compare import get_physical_plan


def test_string_columns_round_trip_through_single_shuffle_key(spark):
    rows = list(
        itertools.product(
            [None, "", "%", "|", "%b", "%p", "%pb", "a|", "|a", "a", "é\n"], repeat=2
        )
    )
    old_rows = rows[::2] * 2
    new_rows = rows[::3] + rows[::4]
    diff_df = diff_row_counts(
        *(
            create_small_dataframe(spark, side, "`a.b` string, c string")
            for side in (old_rows, new_rows)
        ),
        "n"
    )
    deltas = Counter(new_rows)
    deltas.subtract(old_rows)
    assert re.search(r"hashpartitioning\([^,]+, \d+\)", get_physical_plan(diff_df))
    assert Counter(map(tuple, diff_df.collect())) == Counter(
        (*row, delta) for row, delta in deltas.items() if delta
    )


def test_skips_shuffle_for_provably_disjoint_tables(spark):
    narrow_df = create_small_dataframe(spark, [("a",), ("b",)], "x string")
    wide_df = create_small_dataframe(
        spark, [("a", "1"), ("b", None)], "x string, y string"
    )
    cases = [
        (narrow_df.limit(0), False, {("a", 1), ("b", 1)}),
        (wide_df.dropna(), False, {("a", 1, None), ("b", 1, None), ("a", -1, "1")}),
        (wide_df, True, {("a", 1, None), ("a", -1, "1")}),
    ]
    for before_df, is_shuffled, expected in cases:
        diff_df = diff_row_counts(before_df, narrow_df, "n")
        assert ("hashpartitioning" in get_physical_plan(diff_df)) == is_shuffled
        assert Counter(map(tuple, diff_df.collect())) == Counter(expected)
