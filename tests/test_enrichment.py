"""Tests for district enrichment joins and their physical plans."""

import pytest

from hemalake.jobs.inputs import RegistryTables, read_registry
from hemalake.operators.columns import MissingColumnsError
from hemalake.operators.enrichment import (
    enrich_by_code,
    enrich_by_name,
    prepare_dimension,
)
from hemalake.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from hemalake.plans.datasets import global_dataset
from hemalake.plans.districts import prepare_districts
from hemalake.queries.districts import district_match_rate
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture(params=[True, False], ids=["broadcast", "salted"])
def dimension(spark, request):
    rows = [
        ("010101", " Cusco", 1),
        ("20202", "JUNIN", 2),
        ("20202.0", "Puno", 3),
        (None, None, 4),
        ("s/c", "x", 5),
    ]
    df = spark.createDataFrame(rows, "code string, place string, height int")
    return Lookup(prepare_dimension(df, ["code"], ["place"], ["height"]), request.param)


def test_enrich_by_code_joins_on_numeric_keys_and_fans_out_on_duplicates(
    spark, dimension
):
    df = spark.createDataFrame(
        [("10101.0",), ("020202",), ("999",), (None,)], "code string"
    )
    assert collect_sorted_rows(
        enrich_by_code(df, dimension, "code", "code", ["height"])
    ) == [
        (None, 4),
        (None, 5),
        (999, None),
        (10101, 1),
        (20202, 2),
        (20202, 3),
    ]
    assert collect_sorted_rows(
        enrich_by_code(df, dimension, "code", "code", ["height"], match_nulls=False)
    )[0] == (None, None)


def test_enrich_by_name_is_case_insensitive_and_accent_sensitive(spark, dimension):
    df = spark.createDataFrame([("cusco\t",), ("JUNÍN",), (None,)], "PLACE string")
    enriched_df = enrich_by_name(df, dimension, ["PLACE"], ["place"], ["height"])
    assert collect_sorted_rows(enriched_df) == [
        (None, 4),
        ("CUSCO", 1),
        ("JUNÍN", None),
    ]


def test_prepare_districts_raises_on_missing_columns(spark):
    schema = "inei string, departamento string, distrito string, latitude double, longitude double, idh_2019 double"
    with pytest.raises(
        MissingColumnsError, match="provincia, altitude, pct_pobreza_total"
    ):
        prepare_districts(spark.createDataFrame([], schema))


def test_lookup_broadcast_depends_on_measured_size_in_bytes(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "10000")
    assert Lookup.measured(
        spark.range(10).selectExpr("id", "'short' AS text")
    ).broadcastable
    assert not Lookup.measured(
        spark.range(10).selectExpr("id", "repeat('x', 2000) AS text")
    ).broadcastable


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    lookup = Lookup(
        spark.range(5).selectExpr("id AS key", "id AS value"), broadcastable=False
    )
    joined_df = lookup.join(spark.range(8000).selectExpr("id", "1L AS key"), ["key"])
    partition_sizes = [
        row[1]
        for row in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_global_dataset_shuffles_each_source_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        global_dataset(*read_registry(spark, RegistryTables(small_dir)))
    )
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("BroadcastHashJoin") == 3
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_district_match_rate_reads_only_key_columns(spark, small_dir):
    plan = get_physical_plan(district_match_rate(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,ubigeoren:string>" in plan
