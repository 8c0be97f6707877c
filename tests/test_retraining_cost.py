"""Tests for the read and storage costs of retraining."""

from pyspark.sql import functions as F
from hemalake.ml.classifiers import Tree
from hemalake.ml.features import FeatureEstimator
from hemalake.ml.training_sets import unbalanced
from hemalake.ml.tree_nodes import read_nodes
from hemalake.registry import SEED
from tests.compare import assert_same_table


def test_tree_fit_scans_large_training_set_once_and_uses_seeded_sample(spark):
    df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id AS row_id", "hash(id) AS x", "int(x > 1e9) AS target"
    )
    training_set = unbalanced(FeatureEstimator().fit(df), df)
    tree = Tree(max_depth=2, max_rows=100)
    expected_model = tree._grown(training_set.rows.sample(0.1, SEED), 2)
    n_rows_read = spark.sparkContext.accumulator(0)
    training_set.rows = training_set.rows.filter(
        F.udf(lambda _: n_rows_read.add(1) or True, "boolean")("weight")
    )
    assert_same_table(
        read_nodes(spark, [tree.fit(training_set)]), read_nodes(spark, [expected_model])
    )
    assert n_rows_read.value == 1000
