"""Tests for feature imputation, scaling and one-hot encoding."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from hemalake.ml import features
from hemalake.ml.features import FeatureEstimator
from hemalake.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.compare import get_physical_plan, collect_sorted_rows

COLUMNS = "x double, constant double, empty bigint, `the.sex` string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1.0, 0.1, None, "M"),
        (2.0, 0.1, None, "F"),
        (3.0, 0.1, None, "f"),
        (10.0, None, None, None),
    ]
    return FeatureEstimator().fit(spark.createDataFrame(rows, COLUMNS))


def get_feature_names(spark, model) -> list[str]:
    indices, names = zip(
        *collect_sorted_rows(model.feature_table(spark), "feature_no", "feature_name")
    )
    assert indices == tuple(range(model.n_features))
    return list(names)


def test_fit_uses_exact_median_and_population_stddev(spark, model):
    assert model.numeric == [
        ("x", 2.5, 4.0, pytest.approx(3.535534)),
        ("constant", 0.1, 0.1, 1.0),
    ]
    assert get_feature_names(spark, model) == [
        "num__x",
        "num__constant",
        "cat__the.sex_DESCONOCIDO",
        "cat__the.sex_F",
        "cat__the.sex_M",
        "cat__the.sex_f",
    ]


def test_imputes_missing_values_and_encodes_unseen_category_as_zeros(spark, model):
    df = spark.createDataFrame(
        [(4.0, 1.1, 5, "Z"), (float("nan"), None, None, None)], COLUMNS
    )
    vectors = [
        row[0]
        for row in features.assemble_features(model, df)
        .select(features.to_dense_array(model))
        .collect()
    ]
    assert [
        row.features.toArray().tolist() for row in model.transform(df).collect()
    ] == vectors
    np.testing.assert_allclose(
        vectors, [[0, 1, 0, 0, 0, 0], [-1.5 / 3.535534, 0, 1, 0, 0, 0]], atol=1e-6
    )
    imputed_df = features.impute_median(model, df, ["x", "empty"]).select("x", "empty")
    assert imputed_df.collect() == [(4.0, None), (2.5, None)]


def test_transform_avoids_python_udfs_and_vectors_avoid_json_serialization(
    spark, model
):
    df = spark.range(1).selectExpr(
        "4.0D AS x", "1.1D AS constant", "'M' AS `the.sex`", "'old' AS features"
    )
    transformed_df = model.transform(df)
    assert (
        transformed_df.columns == df.columns
        and transformed_df.first().features.toArray().tolist() == [0, 1, 0, 0, 1, 0]
    )
    indicators_expr = "array(named_struct('indicator_no', 1, 'value', 0.25D), named_struct('indicator_no', 3, 'value', 0.75D))"
    assembled_df = features.assemble_features(model, df).withColumn(
        features.INDICATORS_COL, F.expr(indicators_expr)
    )
    synthetic_df = features.with_sparse_vectors(model, assembled_df, ["x"])
    assert synthetic_df.collect() == [
        (4.0, SparseVector(6, {0: 0, 1: 1, 3: 0.25, 5: 0.75}))
    ]
    assert (
        "json"
        not in (
            get_physical_plan(transformed_df) + get_physical_plan(synthetic_df)
        ).lower()
    )
    assert "Arrow" not in get_physical_plan(
        transformed_df
    ) and "Python" not in get_physical_plan(transformed_df)


@pytest.mark.parametrize(
    "broadcast_limit", ["0", "100000000"], ids=["shuffled", "broadcast"]
)
def test_high_cardinality_one_hot_indexes_every_category_and_stays_sparse(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tickets_df = spark.range(60_001).selectExpr("id AS row_id", "string(id) AS ticket")
    model = FeatureEstimator().fit(tickets_df.filter("row_id > 0"))
    slots = {
        ticket: slot for slot, ticket in enumerate(sorted(map(str, range(1, 60_001))))
    }
    encoded_rows = features.one_hot(model, tickets_df, []).collect()
    assert {row.category: (row.n_slots, row.slot_no) for row in encoded_rows} == {
        str(ticket_id): (60_000, slots.get(str(ticket_id)))
        for ticket_id in range(60_001)
    }
    assert model.transform(
        tickets_df.filter("row_id = 77")
    ).first().features == SparseVector(60_000, {slots["77"]: 1})


def test_out_of_fold_model_excludes_categories_unique_to_held_out_fold(spark):
    df = spark.createDataFrame(
        [(0, "a"), (1, "b"), (2, "b")], "fold int, kind string"
    ).withColumn("x", F.col("fold"))
    models = FeatureEstimator().fit_out_of_fold(df, 3)
    assert [get_feature_names(spark, fold_model)[1:] for fold_model in models] == [
        ["cat__kind_b"]
    ] + [["cat__kind_a", "cat__kind_b"]] * 3
    assert [fold_model.numeric[0].median for fold_model in models] == [
        1.5,
        1.0,
        0.5,
        1.0,
    ]
