"""Tests for the filter audit, checked against applying the filters sequentially. All text is synthetic."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hemalake.llm import queries, queries_sql
from hemalake.llm.filter_audit import audit_filters, flag_exact_duplicates
from hemalake.llm.packed_counters import FIELD_LIMIT, PackedCounters
from hemalake.runtime import create_small_dataframe
from tests.compare import assert_same_table, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, load_documents_into_duckdb, generate_prose


def apply_filters_sequentially(docs: list[tuple], filter_names: str) -> list[tuple]:
    """Build the expected audit report from (group key, failed filters, is good) document tuples."""
    report = []
    for group_key in {doc[0] for doc in docs}:
        group_docs, rows = [doc for doc in docs if doc[0] == group_key], []
        for order in map("".join, itertools.permutations(filter_names)):
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed, remaining = [doc for doc in remaining if name in doc[1]], [
                    doc for doc in remaining if name not in doc[1]
                ]
                n_redundant = sum(name in doc[1] for doc in group_docs) - len(removed)
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    sum(doc[1] == name for doc in group_docs),
                )
                rows.append(
                    (
                        name,
                        (
                            group_key,
                            order,
                            step,
                            *counts,
                            sum(doc[2] for doc in removed),
                        ),
                    )
                )
        shapley = {
            name: sum(row[4] for row_filter, row in rows if row_filter == name)
            for name in filter_names
        }
        report += [(*row, shapley[name]) for name, row in rows]
    return sorted(report)


@pytest.mark.parametrize("names", ["X", "ABCDE"])
def test_report_matches_sequential_filtering_for_all_permutations(spark, names):
    rng = random.Random(1)
    docs = [
        (
            rng.choice(["hot"] * 6 + ["b", "", "d"]),
            "".join(name for name in names if rng.random() < 0.4),
            i % 3 == 0,
        )
        for i in range(400)
    ]
    # These column names deliberately collide with the audit's internal columns.
    df = create_small_dataframe(
        spark, [*docs, ("clean", "", True)], "mask string, part string, tallies boolean"
    )
    failure_conditions = {
        name: F.when(F.col("part").contains(name), True) for name in names
    }
    report_df = audit_filters(
        df,
        failure_conditions,
        F.nullif("mask", F.lit("")),
        {"good lost": F.col("tallies")},
    )
    assert report_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good lost",
        "shapley",
    ]
    assert collect_sorted_rows(report_df) == apply_filters_sequentially(
        [*docs, ("clean", "", True)], names
    )
    assert audit_filters(df.limit(0), failure_conditions, F.col("mask")).collect() == []


@pytest.mark.parametrize("names", [[], ["AB"], list("ABCDEFGH")])
def test_rejects_invalid_filter_count_or_name_length(spark, names):
    with pytest.raises(ValueError, match="one character"):
        audit_filters(spark.range(1), dict.fromkeys(names, F.lit(True)), F.col("id"))


@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 120), min_size=4, max_size=4), st.integers(0, 2**51)
        ),
        max_size=32,
    )
)
def test_packed_sums_match_elementwise_sums(terms):
    total = sum(
        (PackedCounters.of(counts) * multiplier for counts, multiplier in terms),
        PackedCounters(),
    )
    assert total.unpacked(4).tolist() == [
        sum(counts[i] * multiplier for counts, multiplier in terms) for i in range(4)
    ]


def test_packed_counter_reaches_field_limit_and_raises_on_overflow():
    at_limit = PackedCounters.of([1, 0, 1]) * FIELD_LIMIT
    assert at_limit.unpacked(3).tolist() == [FIELD_LIMIT, 0, FIELD_LIMIT]
    with pytest.raises(OverflowError):
        at_limit + PackedCounters.of([1, 0, 0])


def test_flags_only_rows_above_min_id_per_digest_as_duplicates(spark):
    rows = [
        (3, "a", False),
        (3, "a", False),
        (4, "a", True),
        (4, "b", False),
        (None, "a", False),
    ]
    rows += [(5, None, False), (6, None, False), (9, "b", True)]
    df = create_small_dataframe(
        spark, rows, "doc_id bigint, digest string, _held_0 boolean"
    )
    flagged_df = flag_exact_duplicates(
        df.withColumn("is_later_copy", F.lit("mine")), "digest"
    )
    assert (
        flagged_df.count() == len(rows)
        and flagged_df.filter("NOT is_later_copy <=> _held_0").isEmpty()
    )
    assert "Broadcast" not in get_physical_plan(
        flagged_df
    ) and "Window" not in get_physical_plan(flagged_df)


def test_query_matches_reference_sql_at_filter_thresholds(spark, small_dir, tmp_path):
    boundary_texts = [
        generate_prose(1, 199),
        generate_prose(1, 200),
        "a a b b",
        "a a a b b",
        "A" + "b" * 49,
        "A" + "ß" * 48,
        "5 % off",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *[generate_prose(2, 300)] * 3,
        generate_prose(3, 100_000),
    ]
    extra_docs = [
        (10**6 + i, text, [None, "", "odd"][i % 3]) for i, text in enumerate(texts)
    ]
    extra_labels = [(10**6, 1, None), (10**6 + 1, None, 1), (-5, 1, 1)]
    for name, rows, schema in [
        ("documents", extra_docs, "doc_id bigint, text string, source string"),
        ("labels", extra_labels, "doc_id bigint, quality int, toxic int"),
    ]:
        base_df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        combined_df = base_df.unionByName(
            create_small_dataframe(spark, rows, schema), allowMissingColumns=True
        )
        combined_df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = load_documents_into_duckdb(tmp_path).sql(queries_sql.FILTER_INTERACTIONS)
    assert_same_table(queries.filter_interactions(spark, str(tmp_path)), expected)
