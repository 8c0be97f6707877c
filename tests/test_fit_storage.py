"""Tests that training set checkpoints are deleted after each fit."""

from pathlib import Path

import pytest
from hemalake.ml import training_sets
from hemalake.ml.classifiers import Tree
from hemalake.ml.pipelines import predict_out_of_fold
from hemalake.ml.training_sets import unbalanced


@pytest.fixture
def rows(spark):
    return spark.range(0, 120, numPartitions=1).selectExpr(
        "id AS row_id", "hash(id) AS x", "int(id % 3 = 0) AS target"
    )


@pytest.fixture
def stored(monkeypatch):
    """Record the checkpoint directory of each training set.

    Every table is treated as large, so earlier checkpoints must be deleted before the next fit starts.
    """
    checkpoint_dirs, original_fit = [], Tree.fit

    def spy_fit(tree, training_set):
        assert not any(path.exists() for path in checkpoint_dirs)
        uri = (
            training_set.rows._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        checkpoint_dirs.append(Path(uri.removeprefix("file:")))
        assert checkpoint_dirs[-1].exists()
        return original_fit(tree, training_set)

    monkeypatch.setattr(training_sets, "ROWS_PER_CORE", 0)
    monkeypatch.setattr(Tree, "fit", spy_fit)
    return checkpoint_dirs


def test_large_folds_are_fitted_sequentially_and_checkpoints_are_deleted(rows, stored):
    scored_df = predict_out_of_fold(
        rows.selectExpr("*", "int(row_id % 2) AS fold"),
        Tree(max_depth=1),
        2,
        unbalanced,
    )
    assert [path.exists() for path in stored] == [False] * 2
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 120
