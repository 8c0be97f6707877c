"""Training sets of preprocessed rows, optionally balanced by oversampling or class weights.

Input rows must have a unique ``row_id`` and a 0/1 ``target``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hemalake.functions.literals import double_sql
from hemalake.ml.features import (
    INDICATORS_COL,
    SCALED_NUMERIC_COL,
    FeatureModel,
    assemble_features,
    with_sparse_vectors,
)
from hemalake.ml.oversampling import smote
from hemalake.operators.sampling import count_by_class
from hemalake.registry import LABEL, ROW_ID
from hemalake.runtime import MAX_CONCURRENT_ACTIONS, settle

WEIGHT = "weight"
# Minimum and maximum feature values per task. Training makes dozens of passes, so scheduling overhead
# dominates below the minimum; the maximum is about 128 MB.
VALUES_PER_TASK = (3_000_000, 16_000_000)
ROWS_PER_CORE = 500_000


def choose_num_partitions(
    spark: SparkSession, features: FeatureModel, n_rows: int
) -> int:
    """Return the partition count for a training set: one per core, within the `VALUES_PER_TASK` bounds."""
    upper_bound, lower_bound = (
        max(1, math.ceil(n_rows * features.n_features / size))
        for size in VALUES_PER_TASK
    )
    return max(lower_bound, min(upper_bound, spark.sparkContext.defaultParallelism))


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return the concurrency limit for fits on ``n_rows`` rows. Small fits leave cores idle; large ones fill disks."""
    return max(
        1,
        min(
            MAX_CONCURRENT_ACTIONS,
            ROWS_PER_CORE * spark.sparkContext.defaultParallelism // max(1, n_rows),
        ),
    )


class TrainingSet:
    """Labeled, weighted feature vectors, checkpointed to truncate lineage before iterative training.

    Rows are partitioned and sorted by ``ids``. MLlib draws samples and bootstrap weights by row position,
    so this keeps training independent of the input order.
    """

    def __init__(
        self,
        features: FeatureModel,
        assembled_df: DataFrame,
        n_rows: int,
        weight_sql: str = "1.0D",
        ids: Sequence[str] = (ROW_ID,),
    ):
        partitioned_df = (
            assembled_df.selectExpr(
                *ids,
                LABEL,
                SCALED_NUMERIC_COL,
                INDICATORS_COL,
                f"{weight_sql} AS {WEIGHT}",
            )
            .repartition(
                choose_num_partitions(assembled_df.sparkSession, features, n_rows), *ids
            )
            .sortWithinPartitions(*ids)
        )
        self.features = features
        self.n_rows = n_rows
        self.rows = settle(
            with_sparse_vectors(features, partitioned_df, [LABEL, WEIGHT])
        )


BalancingStrategy = Callable[[FeatureModel, DataFrame], TrainingSet]


def unbalanced(features: FeatureModel, rows: DataFrame) -> TrainingSet:
    """Build a training set without class balancing."""
    return TrainingSet(features, assemble_features(features, rows), rows.count())


def oversampled(features: FeatureModel, rows: DataFrame) -> TrainingSet:
    """Build a balanced training set by oversampling the minority class with SMOTE."""
    result = smote(assemble_features(features, rows), approximate=True)
    return TrainingSet(
        features, result.balanced, result.n_rows, ids=(ROW_ID, "synthetic_no")
    )


def class_weighted(features: FeatureModel, rows: DataFrame) -> TrainingSet:
    """Build a training set in which each class's weights sum to half the total row count."""
    class_counts = count_by_class(rows, LABEL)
    n_rows = sum(class_counts.values())
    weight_sql = f"{double_sql(n_rows / 2)} / if({LABEL} = 1, {class_counts[1]}, {class_counts[0]})"
    return TrainingSet(features, assemble_features(features, rows), n_rows, weight_sql)
