"""Tests for model generalization to unseen districts and regions, compared with exact reference fits."""

import numpy as np

from hemalake.queries import models
from hemalake.queries.datasets_sql import REGIONAL_DATASET
from hemalake.registry import DISTRICT_MEASURES, LOGISTIC_MODEL, TREE_MODEL
from tests import brute_force
from tests.tables import connect_duckdb, read_pandas


def test_district_risk_map_approximates_reference_counterfactual_scores(
    spark, medium_dir
):
    cohort = read_pandas(medium_dir, "global_cohort")
    measure_cols = list(DISTRICT_MEASURES)
    features = brute_force.prepared(cohort)
    target = cohort.target.to_numpy()
    weights = brute_force.fit_logistic(
        features.to_numpy(), target, 1.0, brute_force.class_weights(target)
    )

    risks = models.district_risk_map(spark, medium_dir).toPandas()
    district_features = brute_force.prepared(cohort[measure_cols], risks).to_dict(
        "records"
    )
    expected = [
        brute_force.logistic_scores(
            features.assign(**district).to_numpy(), weights
        ).mean()
        for district in district_features
    ]
    assert len(risks) == len(read_pandas(medium_dir, "districts"))
    assert np.abs(risks.mean_score - expected).mean() <= 0.05
    for metric_col in ("mean_score", "flagged_share"):
        assert risks[metric_col].between(0, 1).all()
        assert (
            risks.groupby(measure_cols, dropna=False)[metric_col].nunique().max() == 1
        )


def test_leave_one_region_out_auc_is_comparable_to_reference_fits(spark, medium_dir):
    dataset = connect_duckdb(medium_dir).sql(REGIONAL_DATASET).df()
    dataset = dataset.astype(dict.fromkeys(["sw", "juntos", "sis", "qaliwarma"], float))
    results = (
        models.region_holdout_job(spark, medium_dir)
        .toPandas()
        .set_index(["source_file", "model_name"])
    )
    assert len(results) == 2 * dataset.source_file.nunique()

    n_compared = 0
    for region, holdout in dataset.groupby("source_file"):
        region_results = results.loc[region]
        train = dataset[dataset.source_file != region]
        for row in region_results.itertuples():
            assert (row.n_train, row.n_test, row.n_positive) == (
                len(train),
                len(holdout),
                holdout.target.sum(),
            )
            assert (row.tn + row.fp, row.fn + row.tp) == (
                row.n_test - row.n_positive,
                row.n_positive,
            )
        if np.bincount(holdout.target).min() >= 300:
            tolerance = brute_force.sampling_tolerance(holdout.target)
            logistic_auc = brute_force.auc(
                holdout.target, brute_force.weighted_logistic_scores(train, holdout)
            )
            tree_auc = brute_force.auc(
                holdout.target,
                brute_force.weighted_tree_scores(train, holdout, depth=5),
            )
            assert abs(region_results.auc[LOGISTIC_MODEL] - logistic_auc) <= tolerance
            assert region_results.auc[TREE_MODEL] >= tree_auc - tolerance - 0.02
            n_compared += 1
    assert n_compared
