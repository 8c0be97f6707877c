"""Calibrate model scores to anemia probabilities using the holdout set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.jobs.inputs import read_split_datasets
from hemalake.jobs.train import save_models
from hemalake.ml.classifiers import Classifier
from hemalake.ml.pipelines import calibrate_model, fit_pipelines, predict_scores
from hemalake.operators.sampling import hash_row_ids, select_split
from hemalake.registry import LABEL, LOGISTIC_MODEL, ROW_ID, TREE_MODEL
from hemalake.runtime import create_small_dataframe, map_concurrently
from hemalake.sources.stores import ModelStore

_SUMMARY_SCHEMA = "dataset string, model_name string, prevalence double, mean_score double, mean_risk double"


def calibrate_job(
    split_df: DataFrame, classifiers: Sequence[Classifier], model_dir: str, dataset: str
) -> None:
    """Fit class-balanced models on the training split, calibrate them on the test split, and save them."""
    fitted_models = fit_pipelines(select_split(split_df, "train"), classifiers)
    model_names = (classifier.model_name for classifier in classifiers)
    _save_calibrated(
        split_df, dict(zip(model_names, fitted_models)), model_dir, dataset
    )


def recalibrate_job(
    spark: SparkSession, dataset_paths: Mapping[str, str], model_dir: str, out_dir: str
) -> DataFrame:
    """Calibrate the trained models for each named dataset and save them to ``out_dir``.

    Returns each model's mean score and risk on the holdout set. Raises ``ValueError`` if a dataset has changed
    since training.
    """
    store = ModelStore(spark, model_dir)
    summary_rows = []
    for dataset, split_df in read_split_datasets(spark, dataset_paths).items():
        model_names = [
            name for name in (LOGISTIC_MODEL, TREE_MODEL) if store.holds(dataset, name)
        ]
        train_digest = hash_row_ids(select_split(split_df, "train"), ROW_ID)
        if any(store.trained_on(dataset, name) != train_digest for name in model_names):
            raise ValueError(
                f"The dataset {dataset} has changed since training, so its holdout may hold trained rows."
            )
        models = {
            name: PipelineModel(store.load(dataset, name).stages[:2])
            for name in model_names
        }
        for name, model in _save_calibrated(split_df, models, out_dir, dataset).items():
            means = (
                predict_scores(model, select_split(split_df, "test"))
                .agg(*map(F.avg, (LABEL, "score", "risk")))
                .first()
            )
            summary_rows.append((dataset, name, *means))
    return create_small_dataframe(spark, summary_rows, _SUMMARY_SCHEMA)


def _save_calibrated(
    split_df: DataFrame,
    models: Mapping[str, PipelineModel],
    model_dir: str,
    dataset: str,
) -> dict[str, PipelineModel]:
    holdout_df = select_split(split_df, "test")
    calibrated_models = map_concurrently(
        split_df.sparkSession,
        lambda model: calibrate_model(model, holdout_df),
        models.values(),
    )
    save_models(
        select_split(split_df, "train"),
        calibrated_by_name := dict(zip(models, calibrated_models)),
        model_dir,
        dataset,
    )
    return calibrated_by_name
