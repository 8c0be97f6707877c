"""Classifier configurations, each holding its hyperparameters and fitting the corresponding MLlib estimator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from hemalake.ml.branches import MAX_TOP_DEPTH, fit_tree_in_branches
from hemalake.ml.features import FEATURES_COL
from hemalake.ml.regrowth import MAX_TREE_DEPTH, fit_unpruned_tree
from hemalake.ml.training_sets import WEIGHT, TrainingSet
from hemalake.registry import LABEL, LOGISTIC_MODEL, SEED, TREE_MODEL
from hemalake.runtime import map_concurrently, materialize

MAX_ITERATIONS = 1000
# Per-task memory for split statistics. Lower than MLlib's default of 256 because many trees are fitted concurrently.
HISTOGRAM_MB = 64
# A split must lower the impurity by more than this.
ROUNDING_TOLERANCE = 1e-13
# Below this sampling fraction, materializing a sample is cheaper than recomputing it on every pass.
STORED_SHARE = 1 / 3

_COLUMN_PARAMS = {"featuresCol": FEATURES_COL, "labelCol": LABEL, "weightCol": WEIGHT}


class Classifier(Protocol):
    """A model family and its hyperparameters. Any implementation can be fitted, tuned and saved."""

    model_name: ClassVar[str]

    def fit(self, training: TrainingSet) -> Model: ...


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression minimizing ``c * sum(loss) + ||w||^2 / 2``. The intercept is not penalized."""

    c: float = 1.0
    tolerance: float = 1e-4
    model_name: ClassVar[str] = LOGISTIC_MODEL

    def fit(self, training: TrainingSet) -> Model:
        # MLlib averages the loss instead of summing it, and by default penalizes the weights of standardized features.
        estimator = LogisticRegression(
            regParam=1 / (self.c * training.n_rows),
            standardization=False,
            **_COLUMN_PARAMS,
        )
        return estimator.setParams(maxIter=MAX_ITERATIONS, tol=self.tolerance).fit(
            training.rows
        )


@dataclass(frozen=True)
class Tree:
    """A greedy binary decision tree with split thresholds chosen from ``bins`` quantiles of each feature.

    MLlib's classifier prunes sibling leaves that predict the same class, which coarsens their probabilities.
    The variance of a 0/1 label is half its Gini impurity, so a Gini tree is fitted as a regression tree, which
    has the same splits and keeps its leaves. For entropy trees, `regrowth` restores the pruned leaves.
    Pruning never changes a predicted class, so callers that need no scores can skip that step with ``graded=False``.
    With either criterion, the lower levels of a deep tree are fitted by `branches`, which does not prune.

    MLlib holds the tree in the driver JVM during training, and a deep tree has about as many nodes as rows.
    Training therefore uses a uniform sample of at most about ``max_rows``; validation and scoring use all rows.
    """

    criterion: str = "gini"
    max_depth: int | None = None
    bins: int = 256
    max_rows: int = 5_000_000
    graded: bool = True
    model_name: ClassVar[str] = TREE_MODEL

    @property
    def depth(self) -> int:
        return MAX_TREE_DEPTH if self.max_depth is None else self.max_depth

    def learned_rows(self, training: TrainingSet) -> DataFrame:
        """Return the training sample. Fitting scans it at least three times, so small samples are materialized."""
        fraction = min(1.0, self.max_rows / max(training.n_rows, 1))
        sample = training.rows.sample(fraction, SEED)
        return materialize(sample) if fraction < STORED_SHARE else sample

    def fit(self, training: TrainingSet) -> Model:
        train_df = self.learned_rows(training)
        if self.depth > MAX_TREE_DEPTH:
            raise ValueError(
                f"A tree can be at most {MAX_TREE_DEPTH} levels deep, not {self.depth}."
            )
        if self.depth > MAX_TOP_DEPTH:
            n_rows = min(training.n_rows, self.max_rows)
            row_width = len(training.features.input_columns)
            return fit_tree_in_branches(
                self._grown, train_df, n_rows, row_width, self.depth, self.bins
            )
        if self.criterion == "gini" or not self.graded or self.depth == 0:
            return self._grown(train_df, self.depth)
        return fit_unpruned_tree(self._grown, train_df, self.depth)

    def _grown(self, train_df: DataFrame, depth: int) -> Model:
        tree = (
            DecisionTreeRegressor()
            if self.criterion == "gini"
            else DecisionTreeClassifier(impurity=self.criterion)
        )
        # Cache node ids for deep trees to avoid sending the whole partial tree to every task at each level.
        tree.setParams(
            maxDepth=depth,
            maxBins=self.bins,
            cacheNodeIds=depth > 10,
            seed=SEED,
            **_COLUMN_PARAMS,
        )
        return (
            tree.setMaxMemoryInMB(HISTOGRAM_MB)
            .setMinInfoGain(ROUNDING_TOLERANCE)
            .fit(train_df)
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest that averages the probabilities of trees fitted on bootstrap samples."""

    n_trees: int = 40
    max_depth: int = 6
    model_name: ClassVar[str] = "BosqueAleatorio"

    def fit(self, training: TrainingSet) -> Model:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="onethird",
            minInstancesPerNode=20,
            seed=SEED,
            **_COLUMN_PARAMS,
        ).fit(training.rows)


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of shallow trees, each fitted to the residuals of the previous ones."""

    n_trees: int = 12
    max_depth: int = 3
    learning_rate: float = 0.25
    model_name: ClassVar[str] = "ArbolesPotenciados"

    def fit(self, training: TrainingSet) -> Model:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=20,
            seed=SEED,
            **_COLUMN_PARAMS,
        ).fit(training.rows)


def fit_classifiers(
    training: TrainingSet, classifiers: Sequence[Classifier]
) -> list[Model]:
    """Fit the classifiers concurrently on the same training set."""
    return map_concurrently(
        training.rows.sparkSession,
        lambda classifier: classifier.fit(training),
        classifiers,
    )
