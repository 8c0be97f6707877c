"""Coefficient tables and log odds for fitted logistic regression models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from hemalake.functions.literals import quoted
from hemalake.ml.classifiers import Logistic, fit_classifiers
from hemalake.ml.training_sets import WEIGHT, TrainingSet
from hemalake.registry import LABEL
from hemalake.runtime import create_small_dataframe

# Reported coefficients are fitted until the objective stops changing at double precision.
CONVERGENCE_TOLERANCE = 1e-16


def build_coefficient_table(
    training: TrainingSet, c_values: Sequence[float]
) -> DataFrame:
    """Fit a model to convergence for each ``c`` and return rows of ``(c, term, weight, objective)``."""
    models = fit_classifiers(
        training, [Logistic(c, CONVERGENCE_TOLERANCE) for c in c_values]
    )
    rows = []
    for c, model, loss in zip(c_values, models, _compute_log_losses(training, models)):
        weights = model.coefficients.toArray()
        objective = c * loss + weights @ weights / 2
        rows += [
            (c, feature_no, weight, objective)
            for feature_no, weight in [*enumerate(weights), (None, model.intercept)]
        ]
    spark = training.rows.sparkSession
    coefficients_df = create_small_dataframe(
        spark, rows, "c double, feature_no int, weight double, objective double"
    )
    named_df = coefficients_df.join(
        training.features.feature_table(spark), "feature_no", "left"
    )
    return named_df.selectExpr(
        "c", "coalesce(feature_name, 'intercept') AS term", "weight", "objective"
    )


def with_log_odds(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the log odds of class 1 predicted by a logistic regression model, or a pipeline ending in one."""
    return model.transform(df).select(
        *map(quoted, df.columns), vector_to_array("rawPrediction")[1].alias(output_col)
    )


def _compute_log_losses(
    training: TrainingSet, models: Sequence[Model]
) -> Sequence[float]:
    """Compute every model's weighted log loss in a single pass, using a numerically stable form to avoid overflow."""
    df, loss_exprs = training.rows, []
    for i, model in enumerate(models):
        df = with_log_odds(model, df, f"log_odds_{i}")
        neg_margin = f"((1 - 2 * {LABEL}) * log_odds_{i})"
        loss_exprs.append(
            f"sum({WEIGHT} * (greatest({neg_margin}, 0) + log1p(exp(-abs({neg_margin})))))"
        )
    return df.selectExpr(*loss_exprs).first()
