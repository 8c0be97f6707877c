"""End-to-end ML pipelines, from raw input columns to scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.functions.literals import quoted
from hemalake.ml.classifiers import Classifier, fit_classifiers
from hemalake.ml.features import FeatureEstimator
from hemalake.ml.training_sets import (
    BalancingStrategy,
    max_concurrent_fits,
    oversampled,
)
from hemalake.operators.metrics import predicted_class
from hemalake.operators.sampling import FOLD
from hemalake.operators.unions import union_sources
from hemalake.registry import LABEL
from hemalake.runtime import map_concurrently, materialize, temporary_checkpoints


class BalancedPipeline(Estimator):
    """Estimator that combines feature preprocessing, class balancing and a classifier.

    Balancing runs only during fitting and adds no pipeline stage, so scoring never adds or reweights rows.
    """

    def __init__(
        self, classifier: Classifier, balancing: BalancingStrategy = oversampled
    ):
        super().__init__()
        self._classifier = classifier
        self._balancing = balancing

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return fit_pipelines(dataset, [self._classifier], self._balancing)[0]


def fit_pipelines(
    df: DataFrame,
    classifiers: Sequence[Classifier],
    balancing: BalancingStrategy = oversampled,
) -> list[PipelineModel]:
    """Fit a `BalancedPipeline` for each classifier, preprocessing and balancing the data only once."""
    features = FeatureEstimator().fit(df)
    with temporary_checkpoints(df.sparkSession):
        return [
            PipelineModel([features, model])
            for model in fit_classifiers(balancing(features, df), classifiers)
        ]


def predict_out_of_fold(
    df: DataFrame,
    classifier: Classifier,
    n_folds: int,
    balancing: BalancingStrategy = oversampled,
) -> DataFrame:
    """Add an out-of-fold ``score``, holding each row's ``fold`` out of preprocessing, balancing and training."""
    spark = df.sparkSession
    feature_models = FeatureEstimator().fit_out_of_fold(df, n_folds)

    def score_fold(fold: int) -> DataFrame:
        with temporary_checkpoints(spark):
            model = classifier.fit(
                balancing(feature_models[fold], df.filter(F.col(FOLD) != fold))
            )
        return predict_scores(
            PipelineModel([feature_models[fold], model]), df.filter(F.col(FOLD) == fold)
        )

    return union_sources(
        map_concurrently(
            spark, score_fold, range(n_folds), max_concurrent_fits(spark, df.count())
        )
    )


def calibrate_model(model: PipelineModel, holdout_df: DataFrame) -> PipelineModel:
    """Return the model with a final stage that maps its score, inflated by balancing, to a calibrated ``risk``.

    The stage is an isotonic regression on the holdout labels, linear between observed scores and constant outside
    their range. Rows are aggregated by score first, because a tree assigns the same few scores to most rows.
    """
    stats_df = (
        predict_scores(model, holdout_df)
        .groupBy("score")
        .agg(F.avg(LABEL).alias("share"), F.count("*").alias("n"))
    )
    isotonic = IsotonicRegression(
        featuresCol="score", labelCol="share", weightCol="n", predictionCol="risk"
    )
    column, index = _get_score_column(model.stages[-1])
    calibrator = (
        isotonic.fit(materialize(stats_df))
        .setFeaturesCol(column)
        .setFeatureIndex(index or 0)
    )
    return PipelineModel([*model.stages, calibrator])


def predict_scores(model: Model, df: DataFrame, output_col: str = "score") -> DataFrame:
    """Add the probability of class 1, plus ``risk`` if the model was calibrated with `calibrate_model`."""
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    risk_cols = ["risk"] if isinstance(stages[-1], IsotonicRegressionModel) else []
    column, index = _get_score_column(stages[-1 - len(risk_cols)])
    score = F.col(column) if index is None else vector_to_array(F.col(column))[index]
    return model.transform(df).select(
        *map(quoted, df.columns), score.alias(output_col), *risk_cols
    )


def predict_labels(model: Model, df: DataFrame) -> DataFrame:
    """Add ``score`` and the predicted class, ``prediction``."""
    return predict_scores(model, df).withColumn(
        "prediction", predicted_class(F.col("score"))
    )


def _get_score_column(classifier: Model) -> tuple[str, int | None]:
    """Return the score column and its vector index, if any. A regressor on 0/1 labels predicts the score directly."""
    return (
        ("probability", 1)
        if classifier.hasParam("probabilityCol")
        else ("prediction", None)
    )
