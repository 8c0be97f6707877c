"""Tests for Bloom filters and for line deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemalake.llm import bloom, queries, queries_sql
from hemalake.llm.line_dedup import dedup_lines
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_documents_into_duckdb,
    collect_by_doc_id,
    generate_prose,
)


def test_filters_have_no_false_negatives_and_few_false_positives(spark):
    """Hashes below 500 are duplicated across partitions; hashes 500 to 999 are duplicated within one partition."""
    hashes_df = spark.range(1000, 20_000, numPartitions=3).union(
        spark.range(1000, numPartitions=2).selectExpr("id % 500")
    )
    hashes_df = hashes_df.union(
        spark.range(1000, 2000, numPartitions=1).selectExpr("id DIV 2")
    )
    maybe_duplicate = bloom.might_contain(
        bloom.build_duplicate_filter(hashes_df, 20_000), np.arange(40_000)
    )
    maybe_present = bloom.might_contain(
        bloom.build_bloom_filter(hashes_df, 20_000), np.arange(40_000)
    )
    assert maybe_duplicate[:1000].all() and maybe_duplicate[1000:20_000].mean() < 0.02
    assert maybe_present[:20_000].all() and maybe_present[20_000:].mean() < 0.02


def test_filter_size_is_capped_at_max_bytes(spark, configure):
    configure(bloom.MAX_BYTES_SETTING, "4096")
    assert (
        bloom.build_bloom_filter(spark.range(9), expected=10**12).value.nbytes == 4096
    )


@pytest.mark.parametrize("filter_bytes, most_suspects", [(2**20, 2600), (1, 20_000)])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, configure, filter_bytes, most_suspects
):
    configure(bloom.MAX_BYTES_SETTING, str(filter_bytes))
    df = spark.range(20_000).selectExpr(
        "id AS word", "nullif(id, 0) AS key", "'mine' AS bits"
    )
    keys_df = spark.range(0, 20_000, 10).selectExpr("nullif(id, 0) AS key")
    candidates, unmatched = (
        [row.word for row in split_df.collect()]
        for split_df in bloom.split_by_keys(df, F.col("key"), keys_df)
    )
    assert sorted(candidates + unmatched) == list(range(20_000))
    assert (
        set(range(0, 20_000, 10)) <= set(candidates)
        and len(candidates) <= most_suspects
    )


@pytest.mark.parametrize(
    "keep, choose, filter_bytes", [("first", min, 2**20), ("last", max, 1)]
)
def test_dedup_matches_brute_force_even_with_saturated_filter(
    spark, configure, keep, choose, filter_bytes
):
    configure(bloom.MAX_BYTES_SETTING, str(filter_bytes))
    rng = random.Random(2)
    lines = [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        " " + "k" * 39,
        *(generate_prose(seed, 8) for seed in range(120)),
    ]
    formatters = (str, str, str.upper, " \t{}\r".format)
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=6))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join([generate_prose(999, 8)] * 9),
        *["\n".join(lines[:7] * 2)] * 5,
    ]
    actual = collect_by_doc_id(
        dedup_lines(create_documents_df(spark, texts), keep=keep),
        "kept_text",
        "n_lines",
        "n_dropped",
    )
    assert actual == brute_force.remove_shared_lines(texts, 40, 5, choose)


def test_rows_with_same_id_including_null_count_as_one_document(spark):
    rare_line = generate_prose(1, 9)
    common_line = generate_prose(2, 9)
    docs_df = create_documents_df(
        spark, [rare_line] * 4 + [common_line] * 4, [1, 1, None, None, 2, 2, 3, None]
    )
    actual = collect_sorted_rows(
        dedup_lines(docs_df, min_documents=3), "doc_id", "n_dropped"
    )
    assert actual == [
        (None, 0),
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 1),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        queries.repeated_lines(spark, medium_dir),
        load_documents_into_duckdb(medium_dir).sql(queries_sql.REPEATED_LINES),
    )
