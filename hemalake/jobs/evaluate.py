"""Evaluate saved models on their holdout sets and write one report per model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.jobs.inputs import read_split_datasets
from hemalake.ml.pipelines import predict_labels
from hemalake.ml.trees import feature_importances, top_importances
from hemalake.operators.columns import LeakageError
from hemalake.operators.metrics import (
    OUTCOMES,
    classification_report,
    count_outcomes,
    with_metrics,
)
from hemalake.operators.roc import Thresholds
from hemalake.operators.sampling import hash_row_ids, select_split
from hemalake.operators.unions import union_sources
from hemalake.registry import LABEL, LOGISTIC_MODEL, ROW_ID, TREE_MODEL
from hemalake.runtime import map_concurrently, materialize, run_concurrently
from hemalake.sources.stores import (
    KeyedTables,
    ModelNotFoundError,
    ModelStore,
    model_key,
)

log = logging.getLogger(__name__)

MODEL_KEY = ("dataset", "model_name")
METRICS = ("precision", "recall", "f1", "accuracy")

_COUNTS_SCHEMA = (
    "dataset string, model_name string, tn bigint, fp bigint, fn bigint, tp bigint"
)
_AUC_SCHEMA = "dataset string, model_name string, n_positive bigint, n_negative bigint, auc double"


def write_model_report(
    reports: KeyedTables,
    key: Sequence[str],
    counts_df: DataFrame,
    **extra_tables: DataFrame,
) -> None:
    """Write the confusion matrix and classification report, overwriting only this dataset and model's report."""
    tables = {
        "confusion_matrix": counts_df,
        "class_report": classification_report(counts_df, MODEL_KEY),
    }
    reports.replace(key, tables | extra_tables)


def read_metrics(
    reports: KeyedTables, keys: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Return confusion matrix counts and positive-class metrics for the given report keys (default: all)."""
    return with_metrics(
        reports.read("confusion_matrix", keys, _COUNTS_SCHEMA), *METRICS
    )


def evaluation_summary(
    reports: KeyedTables, keys: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Return one summary row per `evaluate_job` report for the given keys (default: all)."""
    summary_df = read_metrics(reports, keys).join(
        reports.read("roc_auc", keys, _AUC_SCHEMA), list(MODEL_KEY)
    )
    return summary_df.selectExpr(
        *MODEL_KEY,
        "n_positive + n_negative AS n_test",
        "n_positive",
        *OUTCOMES,
        *METRICS,
        "auc",
    )


def evaluate_job(
    spark: SparkSession,
    dataset_paths: Mapping[str, str],
    model_dir: str,
    report_dir: str,
    model_names: Sequence[str] = (LOGISTIC_MODEL, TREE_MODEL),
) -> DataFrame:
    """Evaluate the saved models for each named dataset. Missing models are logged and skipped.

    This job shares only files with training, so it recomputes the train/test split from the dataset. Raises
    ``LeakageError`` if the training split differs from the one a model was trained on.
    """
    store = ModelStore(spark, model_dir)
    reports = KeyedTables(spark, report_dir)
    splits = read_split_datasets(spark, dataset_paths)

    def try_load_model(key: tuple[str, str]) -> PipelineModel | None:
        try:
            return store.load(*key)
        except ModelNotFoundError as exc:
            log.error("Skipping a model: %s", exc)
            return None

    keys = [(dataset, model_name) for dataset in splits for model_name in model_names]
    loaded_models, train_digests = run_concurrently(
        spark,
        lambda: map_concurrently(spark, try_load_model, keys),
        lambda: {
            name: hash_row_ids(select_split(split_df, "train"), ROW_ID)
            for name, split_df in splits.items()
        },
    )
    models = {key: model for key, model in zip(keys, loaded_models) if model}
    if not models:
        raise ModelNotFoundError(
            f"{model_dir} holds no model for any readable dataset."
        )
    for key in models:
        if store.trained_on(*key) != train_digests[key[0]]:
            raise LeakageError(
                f"{model_key(*key)} was not trained on this dataset's training side. Train it again."
            )
    write_reports(
        spark,
        reports,
        models,
        {name: select_split(split_df, "test") for name, split_df in splits.items()},
    )
    return evaluation_summary(reports, list(models))


def write_reports(
    spark: SparkSession,
    reports: KeyedTables,
    models: Mapping[tuple[str, str], PipelineModel],
    holdouts: Mapping[str, DataFrame],
) -> None:
    """Evaluate each model on its holdout set and overwrite its report, keyed by dataset and model name.

    Predictions are unioned so that all ROC curves and AUCs can be computed from one threshold table.
    """

    def add_model_key(key: Sequence[str], df: DataFrame) -> DataFrame:
        return df.select(
            *(F.lit(value).alias(name) for name, value in zip(MODEL_KEY, key)), "*"
        )

    def score_holdout(key: tuple[str, str]) -> DataFrame:
        return add_model_key(
            key,
            predict_labels(models[key], holdouts[key[0]]).select(
                LABEL, "score", "prediction"
            ),
        )

    scored_df = materialize(
        union_sources(map_concurrently(spark, score_holdout, models))
    )
    thresholds = Thresholds.of_scores(scored_df, MODEL_KEY)
    metric_dfs = map_concurrently(
        spark,
        materialize,
        [count_outcomes(scored_df, MODEL_KEY), thresholds.curve(), thresholds.area()],
    )

    def write_report(key: tuple[str, str]) -> None:
        counts_df, roc_df, auc_df = (
            df.filter(F.array(*MODEL_KEY) == F.lit(list(key))) for df in metric_dfs
        )
        tables = {"roc_curve": roc_df, "roc_auc": auc_df}
        if hasattr(type(models[key].stages[-1]), "featureImportances"):
            tables["top_importances"] = add_model_key(
                key, top_importances(feature_importances(spark, models[key]))
            )
        write_model_report(reports, key, counts_df, **tables)

    map_concurrently(spark, write_report, models)
