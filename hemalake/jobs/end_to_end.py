"""Run preparation, training and evaluation in sequence, passing data between phases through files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hemalake.jobs.evaluate import MODEL_KEY, evaluate_job
from hemalake.jobs.inputs import Registry
from hemalake.jobs.prepare import dataset_folders, etl_job
from hemalake.jobs.train import train_job
from hemalake.ml.classifiers import Classifier
from hemalake.ml.tuning import FULL_GRID
from hemalake.operators.metrics import OUTCOMES
from hemalake.sources.folders import VersionedFolder
from hemalake.sources.stores import publish_table, read_published

log = logging.getLogger(__name__)


def raw_to_report_job(
    spark: SparkSession,
    registry: Registry,
    run_dir: str,
    grid: Sequence[Classifier] = FULL_GRID,
) -> DataFrame:
    """Run the phases not yet completed in ``run_dir`` and return one summary row per dataset and model.

    A phase is complete once its summary is published. Reuse the same directory to resume an interrupted
    run, or use a new directory to start from scratch.
    """
    data_dir = f"{run_dir}/datasets"
    model_dir = f"{run_dir}/models"
    dataset_paths = dataset_folders(data_dir)
    phases = {
        "preparation": lambda: etl_job(spark, registry, data_dir),
        "training": lambda: train_job(spark, dataset_paths, model_dir, grid),
        "evaluation": lambda: evaluate_job(
            spark, dataset_paths, model_dir, f"{run_dir}/reports"
        ),
    }
    summaries = {}
    for name, run_phase in phases.items():
        summary_dir = f"{run_dir}/summaries/{name}"
        if VersionedFolder(spark, summary_dir).versions():
            log.info("The %s phase is already finished.", name)
            summaries[name] = read_published(spark, summary_dir)
        else:
            summaries[name] = publish_table(run_phase(), summary_dir)
    summary_df = summaries["training"].join(summaries["evaluation"], list(MODEL_KEY))
    count_exprs = ("n_train + n_test AS n_rows", "n_train", "n_test", "n_positive")
    return summary_df.selectExpr(*MODEL_KEY, *count_exprs, *OUTCOMES, "recall", "auc")
