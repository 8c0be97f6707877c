"""Tests for calibration, program effects, thresholds, model comparison and district resolution on synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hemalake.jobs.programs import estimate_program_effects, compute_risk_ratios
from hemalake.operators.comparison import compare_models
from hemalake.queries import models
from hemalake.queries.datasets_sql import REGIONAL_DATASET
from hemalake.runtime import create_small_dataframe
from hemalake.sources.tables import read_table
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.tables import connect_duckdb, read_pandas


def fit_reference_isotonic(scores: pd.Series, target: pd.Series) -> pd.Series:
    """Return the isotonic regression fit for each distinct score, using the min-max formula."""
    groups = target.groupby(scores).agg(["sum", "size"])
    cum_positives, cum_counts = (
        np.append(0, groups[name].cumsum()) for name in groups.columns
    )
    fitted_values = [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(groups))
    ]
    return pd.Series(fitted_values, groups.index)


def max_threshold_for_recall(scores: np.ndarray, recall_pct: int) -> float:
    return np.sort(scores)[::-1][-(-recall_pct * len(scores) // 100) - 1]


def test_calibrated_risks_match_isotonic_regression_on_held_out_scores(
    spark, medium_dir
):
    risks_pdf = models.calibrated_risk_job(spark, medium_dir).toPandas()
    row_counts = {
        name: len(read_pandas(medium_dir, name))
        for name in ("new_children", "regional_cohort")
    }
    assert (
        risks_pdf.model_name.nunique() == 2
        and (
            risks_pdf.split_side.isna() == (risks_pdf.table_name == "new_children")
        ).all()
    )
    for _, model_pdf in risks_pdf.groupby("model_name"):
        test_pdf = model_pdf[model_pdf.split_side == "test"]
        curve = fit_reference_isotonic(test_pdf.score, test_pdf.target)
        np.testing.assert_allclose(
            model_pdf.risk, np.interp(model_pdf.score, curve.index, curve), atol=1e-9
        )
        assert dict(
            model_pdf.groupby("table_name").row_id.nunique()
        ) == row_counts and len(model_pdf) == sum(row_counts.values())
        assert (
            test_pdf.risk.mean() == pytest.approx(test_pdf.target.mean())
            and test_pdf.score.mean() > 2 * test_pdf.risk.mean()
        )


def test_risk_ratios_require_positive_cases_and_program_effects_require_control_group(
    spark, small_dir, tmp_path
):
    rows = [
        ("inside", True, 1, 0.5),
        ("inside", False, 0, 0.5),
        ("outside", True, 0, 0.5),
        ("outside", False, 1, 0.5),
    ]
    weighted_df = create_small_dataframe(
        spark, rows, "program_name string, is_member boolean, target int, w double"
    )
    assert collect_sorted_rows(compute_risk_ratios(weighted_df)) == [
        ("inside", 1, 1, None, 1, 0, None, None, None),
        ("outside", 1, 1, 0, 0, 1, 0, None, None),
    ]
    all_enrolled_df = read_table(spark, small_dir, "regional_cohort").withColumn(
        "sis", F.lit(1)
    )
    assert (
        estimate_program_effects(all_enrolled_df, str(tmp_path), ["sis"]).collect()
        == []
    )


def test_out_of_fold_thresholds_are_close_to_reference_fit(spark, medium_dir):
    dataset = connect_duckdb(medium_dir).sql(REGIONAL_DATASET).df()
    dataset = dataset.astype(dict.fromkeys(["sw", "juntos", "sis", "qaliwarma"], float))
    thresholds_pdf = (
        models.threshold_stability(spark, medium_dir)
        .toPandas()
        .sort_values("group_name")
    )
    positive_scores = brute_force.weighted_logistic_scores(
        dataset, dataset[dataset.target == 1]
    )
    for (scope, recall_pct), group_pdf in thresholds_pdf.groupby(
        ["scope", "wanted_pct"]
    ):
        assert (group_pdf.n_rows.sum(), group_pdf.n_positive.sum()) == (
            len(dataset),
            len(positive_scores),
        )
        if scope == "fold":
            assert list(group_pdf.n_positive) == list(
                map(len, np.array_split(positive_scores, 5))
            )
        if scope == "all":
            assert group_pdf.threshold.item() == pytest.approx(
                max_threshold_for_recall(positive_scores, recall_pct), abs=0.05
            )


def test_compare_models_skips_unpaired_cases_and_returns_null_for_undefined_metrics(
    spark,
):
    rows = [
        ("one class", model, case_id, 1, score)
        for case_id in range(5)
        for model, score in (("x", 0.9), ("Y", 0.5))
    ]
    rows += [
        ("one negative", model, case_id, int(case_id > 0), case_id / 4)
        for case_id in range(3)
        for model in "ab"
    ]
    rows += [
        ("other targets", "a", 1, 1, 0.5),
        ("other targets", "b", 1, 0, 0.5),
        ("alone", "a", 1, 1, 0.5),
    ]
    scores_df = create_small_dataframe(
        spark,
        rows,
        "dataset string, model_name string, case_id int, target int, score double",
    )
    assert collect_sorted_rows(compare_models(scores_df, ["dataset"])) == [
        ("one class", "Y", "x", 5, 0, 0, 5, "x", None, None, None, None),
        ("one negative", "a", "b", 2, 1, 0, 0, None, 1, 1, None, None),
    ]
