"""Tests that validate fitted models against exact NumPy reference fits and holdout data."""

import re
import weakref
from functools import partial

import numpy as np
import pandas as pd
import pytest

from hemalake.jobs.inputs import RegistryTables
from hemalake.jobs.scoring import compute_district_risks, score_unlabeled_job
from hemalake.ml import regrowth
from hemalake.ml.classifiers import Logistic, Tree
from hemalake.ml.coefficients import CONVERGENCE_TOLERANCE
from hemalake.ml.features import FeatureEstimator
from hemalake.ml.pipelines import BalancedPipeline, predict_scores
from hemalake.ml.training_sets import class_weighted, oversampled, unbalanced
from hemalake.ml.tree_nodes import read_nodes, saved_tree
from hemalake.plans.districts import prepare_districts
from hemalake.queries import models, streams
from hemalake.queries.shared_sql import ENRICHED_CTE
from hemalake.registry import COHORT_TABLES, DISTRICT_MEASURES
from hemalake.sources.tables import read_table
from tests import brute_force
from tests.brute_force import sampling_tolerance, weighted_logistic_scores
from tests.compare import assert_same_table
from tests.tables import connect_duckdb, read_pandas


@pytest.fixture(scope="module")
def regional(medium_dir) -> pd.DataFrame:
    return read_pandas(medium_dir, "regional_cohort").set_index("row_id")


@pytest.fixture(scope="module")
def children(medium_dir, regional) -> pd.DataFrame:
    """Return ``new_children`` with an ``expected`` score column from an exact class-weighted logistic fit."""
    new_children = read_pandas(medium_dir, "new_children").set_index("row_id")
    return new_children.assign(
        expected=weighted_logistic_scores(regional, new_children)
    )


def exact_balanced_tree_accuracy(cohort: pd.DataFrame) -> float:
    target = cohort.target.to_numpy()
    x = brute_force.prepared(cohort).to_numpy()
    weights = brute_force.class_weights(target)
    return brute_force.balanced_accuracy(
        target, brute_force.tree_predictions(x, target, weights, 5)
    )


def assert_minimizes_objective(
    fit: pd.DataFrame, cohort: pd.DataFrame, c: float, row_weights=1.0
) -> None:
    features = brute_force.prepared(cohort)
    target = cohort.target.to_numpy()
    assert sorted(fit.term) == sorted([*features.columns, "intercept"])
    weights = fit.set_index("term").weight[[*features.columns, "intercept"]].to_numpy()
    optimal_weights = brute_force.fit_logistic(
        features.to_numpy(), target, c, row_weights
    )
    np.testing.assert_allclose(weights, optimal_weights, atol=1e-6)
    min_objective = brute_force.logistic_objective(
        features.to_numpy(), target, optimal_weights, c, row_weights
    )
    np.testing.assert_allclose(fit.objective, min_objective, rtol=1e-10)


def assert_holdout_performance(scored: pd.DataFrame, cohort: pd.DataFrame) -> None:
    assert sorted(scored.row_id) == sorted(cohort.index)
    assert (scored.prediction == (scored.score > 0.5)).all() and scored.score.between(
        0, 1
    ).all()
    test, train = (scored[scored.split_side == split] for split in ("test", "train"))
    baseline = weighted_logistic_scores(
        cohort.loc[train.row_id], cohort.loc[test.row_id]
    )
    assert len(test) == len(cohort) / 5
    assert (
        brute_force.auc(test.target, test.score)
        > brute_force.auc(test.target, baseline) - 0.08
    )
    assert 0.45 < train.groupby("target").score.mean().mean() < 0.55


def test_logistic_fit_minimizes_objective_at_each_regularization_strength(
    spark, awkward_dir
):
    fits = models.logistic_regression(spark, awkward_dir).toPandas().groupby("c")
    assert list(fits.groups) == [0.01, 0.1, 1, 10]
    for c, fit in fits:
        assert_minimizes_objective(fit, read_pandas(awkward_dir, "global_cohort"), c)


def test_class_weighted_logistic_minimizes_weighted_objective(spark, awkward_dir):
    cohort = read_pandas(awkward_dir, "regional_cohort")
    fit = models.class_weighted_logistic(spark, awkward_dir).toPandas()
    assert_minimizes_objective(
        fit, cohort, 1.0, brute_force.class_weights(cohort.target.to_numpy())
    )
    np.testing.assert_allclose(fit.odds_ratio, np.exp(fit.weight))


def test_logistic_fit_converges_with_high_cardinality_feature(spark, tmp_path):
    """The L2 penalty has curvature 1, so a near-zero gradient verifies the minimum without a dense solver."""
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "int(hash(id) % 4 = 0) AS target", "string(id % 5000) AS red"
    )
    df.write.parquet(f"{tmp_path}/regional_cohort.parquet")
    fit = (
        models.class_weighted_logistic(spark, str(tmp_path))
        .toPandas()
        .set_index("term")
    )
    cohort = df.toPandas()
    terms = "cat__red_" + cohort.red
    row_weights = brute_force.class_weights(cohort.target.to_numpy())
    weights = fit.weight.drop("intercept")
    log_odds = terms.map(fit.weight) + fit.weight["intercept"]
    residuals = row_weights * (1 / (1 + np.exp(-log_odds)) - cohort.target)
    assert (
        len(weights) == 5000
        and np.linalg.norm(
            [*(residuals.groupby(terms).sum() + weights), residuals.sum()]
        )
        < 1e-3
    )
    objective = (
        row_weights @ np.logaddexp(0, (1 - 2 * cohort.target) * log_odds)
        + weights @ weights / 2
    )
    np.testing.assert_allclose(fit.objective, objective, rtol=1e-10)


def test_regularization_keeps_weights_finite_for_separable_classes(spark):
    df = spark.range(3000).selectExpr(
        "id AS row_id",
        "int(id < 400) AS target",
        "if(id = 9, -1e6, id) AS x",
        "string(id < 400) AS s",
    )
    model = (
        BalancedPipeline(Logistic(10.0, CONVERGENCE_TOLERANCE), unbalanced)
        .fit(df)
        .stages[-1]
    )
    pdf = df.toPandas()
    x = brute_force.prepared(pdf).to_numpy()
    target = pdf.target.to_numpy()
    actual_and_expected = np.array(
        [*model.coefficients, model.intercept]
    ), brute_force.fit_logistic(x, target, 10.0)
    np.testing.assert_allclose(
        *(
            brute_force.logistic_objective(x, target, weights, 10.0)
            for weights in actual_and_expected
        ),
        rtol=1e-9,
    )
    # MLlib stops at a mean gradient of 1e-8 regardless of the configured tolerance. The only curvature here
    # comes from the L2 penalty, 1 / (c * n), so the weights can differ by up to 1e-8 * c * n.
    np.testing.assert_allclose(*actual_and_expected, atol=1e-8 * 10.0 * len(pdf))


def test_logistic_fit_converges_with_extreme_class_weights(spark):
    df = spark.range(6000).selectExpr(
        "id AS row_id",
        "int(id % 750 = 0) AS target",
        "hash(id) / 1e9 AS x",
        "string(id % 7) AS s",
    )
    model = (
        BalancedPipeline(Logistic(1.0, CONVERGENCE_TOLERANCE), class_weighted)
        .fit(df)
        .stages[-1]
    )
    pdf = df.toPandas()
    target = pdf.target.to_numpy()
    expected = brute_force.fit_logistic(
        brute_force.prepared(pdf).to_numpy(),
        target,
        row_weights=brute_force.class_weights(target),
    )
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], expected, atol=1e-5
    )


def test_tree_node_counts_match_rows_routed_to_each_node(spark, medium_dir):
    cohort = read_pandas(medium_dir, "global_cohort")
    features = brute_force.prepared(cohort, scaled=False)
    target = cohort.target.to_numpy()
    trees = (
        models.decision_tree(spark, medium_dir)
        .toPandas()
        .sort_values("node_id")
        .groupby("criterion")
    )
    assert sorted(trees.groups) == ["entropy", "gini"]
    for criterion, nodes in trees:
        node_masks = {1: np.ones(len(cohort), bool)}
        n_correct = 0
        for node in nodes.itertuples():
            mask = node_masks.pop(node.node_id)
            assert (node.n_rows, node.n_positive) == (
                mask.sum(),
                target[mask].sum(),
            ) and node.n_rows > 0
            if node.feature_name is None:
                n_correct += max(node.n_positive, node.n_rows - node.n_positive)
            else:
                left_mask = features[node.feature_name].to_numpy() <= node.threshold
                node_masks |= {
                    2 * node.node_id: mask & left_mask,
                    2 * node.node_id + 1: mask & ~left_mask,
                }
        reference_predictions = brute_force.tree_predictions(
            features.to_numpy(), target, np.ones(len(target)), 5, criterion
        )
        assert not node_masks and nodes.node_id.max() < 64
        assert n_correct / len(cohort) > np.mean(reference_predictions == target) - 0.02


def test_tree_node_counts_cover_full_cohort_when_trained_on_sample(
    spark, medium_dir, monkeypatch
):
    cohort = read_pandas(medium_dir, "global_cohort")
    features = brute_force.prepared(cohort, scaled=False)
    target = cohort.target.to_numpy()
    monkeypatch.setattr(models, "Tree", partial(Tree, max_rows=len(cohort) // 10))
    trees = models.decision_tree(spark, medium_dir).toPandas().sort_values("node_id")
    roots = trees[trees.node_id == 1]
    assert (
        list(zip(roots.n_rows, roots.n_positive)) == [(len(cohort), target.sum())] * 2
    )
    for _, nodes in trees.groupby("criterion"):
        node_masks = {1: np.ones(len(cohort), bool)}
        for node in nodes.itertuples():
            mask = node_masks.pop(node.node_id)
            assert (node.n_rows, node.n_positive) == (mask.sum(), target[mask].sum())
            if node.feature_name is not None:
                left_mask = features[node.feature_name].to_numpy() <= node.threshold
                node_masks |= {
                    2 * node.node_id: mask & left_mask,
                    2 * node.node_id + 1: mask & ~left_mask,
                }
        assert not node_masks


def test_gini_tree_keeps_leaves_that_differ_only_in_probability(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id", "int(id < 100) AS x", "int(id % 10 < 1 + 3 * x) AS target"
    )
    model = BalancedPipeline(Tree("gini", 3), unbalanced).fit(df)
    assert dict(
        predict_scores(model, df).select("x", "score").distinct().collect()
    ) == {0: 0.1, 1: 0.4}


def test_entropy_tree_keeps_leaves_that_differ_only_in_probability(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id",
        "int(id < 100) AS x",
        "id % 100 AS y",
        "int(id % 10 BETWEEN 4 AND 4 + 3 * x) AS target",
    )
    model = BalancedPipeline(Tree("entropy", 1), unbalanced).fit(df)
    assert dict(
        predict_scores(model, df).select("x", "score").distinct().collect()
    ) == {0: 0.1, 1: 0.4}
    assert list(model.stages[-1].featureImportances) == [1, 0]


def test_truncated_tree_matches_tree_trained_to_same_depth(spark, small_dir):
    cohort_df = read_table(spark, small_dir, "global_cohort")
    training_set = unbalanced(FeatureEstimator().fit(cohort_df), cohort_df)
    shallow_tree, deep_tree = (
        Tree("gini", depth).fit(training_set) for depth in (3, 7)
    )
    with saved_tree(spark, deep_tree) as saved:
        assert_same_table(
            read_nodes(spark, [saved.rebuilt(saved.nodes, 3)]),
            read_nodes(spark, [shallow_tree]),
        )


def test_regrowing_pruned_branches_on_row_subsets_matches_greedy_entropy_tree(
    spark, monkeypatch
):
    """Class 0 is the majority for every feature combination, so plain MLlib prunes to the root at any depth."""
    df = spark.range(3200).selectExpr(
        "id AS row_id",
        *(f"getbit(id, {bit}) AS {name}" for bit, name in enumerate("abcd")),
        "int(id DIV 16 < if(a = 0, 8 + 20 * b + 6 * c, 60 + 25 * d * (1 + b / 2))) AS target",
    )
    fit_calls, original_grown = [], Tree._grown

    def spy_grown(tree, train_df, depth):
        fit_calls.append((train_df.filter("target < 2").count(), depth))
        return original_grown(tree, train_df, depth)

    monkeypatch.setattr(Tree, "_grown", spy_grown)
    model = BalancedPipeline(Tree("entropy", 5), unbalanced).fit(df)
    scored = predict_scores(model, df).toPandas()
    x = scored[list("abcd")].to_numpy()
    target = scored.target.to_numpy()
    expected = {}
    gains = np.zeros(4)
    node_queue = [(1, np.ones(len(x), bool))]
    for node_id, mask in node_queue:
        expected[node_id] = (None, mask.sum(), target[mask].sum())
        if scored[mask].groupby(list("abcd")).target.mean().nunique() > 1:
            feature, _ = brute_force.find_best_split(
                x[mask], target[mask], np.ones(mask.sum()), "entropy"
            )
            child_masks = [mask & (x[:, feature] == value) for value in (0, 1)]
            parent_impurity, *child_impurities = (
                m.sum() * brute_force.impurity(target[m].mean(), "entropy")
                for m in (mask, *child_masks)
            )
            expected[node_id], gains[feature] = (
                feature,
                *expected[node_id][1:],
            ), gains[feature] + parent_impurity - sum(child_impurities)
            node_queue += enumerate(child_masks, start=2 * node_id)
    nodes = read_nodes(spark, model.stages[1:]).collect()
    assert {
        node.node_id: (node.feature_no, node.n_rows, node.n_positive) for node in nodes
    } == expected
    np.testing.assert_allclose(
        scored.score, scored.groupby(list("abcd")).target.transform("mean")
    )
    np.testing.assert_allclose(
        model.stages[-1].featureImportances.toArray(), gains / gains.sum(), atol=1e-9
    )
    assert max(depth for _, depth in fit_calls) == 5 + regrowth.LOOKAHEAD_DEPTH and all(
        n_rows <= 1600 for n_rows, _ in fit_calls[2:]
    )


@pytest.mark.parametrize("query", [models.explain_scores, models.explain_tree_scores])
def test_each_score_is_explained_by_its_only_matching_rule(
    spark, medium_dir, regional, children, query
):
    explanations = (
        query(spark, medium_dir).toPandas().set_index("row_id").loc[children.index]
    )
    cohort, new_children = (
        pdf.fillna(regional.median(numeric_only=True)).fillna("DESCONOCIDO")
        for pdf in (regional, children)
    )
    connection = connect_duckdb(medium_dir)
    weights = brute_force.class_weights(cohort.target.to_numpy())
    connection.register("cohort", cohort).register(
        "new", new_children.drop(columns="received_at")
    )
    calibration_error = 0
    for (rule, n_rows, n_positive, score), rule_rows in explanations.groupby(
        list(explanations.columns)
    ):
        cohort_mask, new_children_mask = (
            connection.sql(f'SELECT {rule} AS met FROM "{name}"').df().met.to_numpy()
            for name in ("cohort", "new")
        )
        assert list(rule_rows.index) == list(new_children.index[new_children_mask])
        assert (n_rows, n_positive) == (
            cohort_mask.sum(),
            cohort.target[cohort_mask].sum(),
        )
        assert (
            len(rule.split(" AND ")) == 5 or min(n_positive, n_rows - n_positive) < 30
        )
        calibration_error += abs(
            weights[cohort_mask] @ (score - cohort.target[cohort_mask])
        )
    assert calibration_error / len(cohort) < 0.12


def test_each_row_matches_exactly_one_rule_evaluated_as_sql(
    spark, medium_dir, regional
):
    imputed = regional.fillna(regional.median(numeric_only=True)).fillna("DESCONOCIDO")
    connection = connect_duckdb(medium_dir).register("filled", imputed)
    match_counts = np.zeros(len(imputed))
    predictions = np.zeros(len(imputed))
    for rule in models.tree_rules(spark, medium_dir).collect():
        assert all(
            re.fullmatch(r"\w+ ((<=|>) -?[0-9.]+|(=|<>) '.*')", predicate)
            for predicate in rule.rule_text.split(" AND ")
        )
        mask = (
            connection.sql(f"SELECT {rule.rule_text} AS met FROM filled")
            .df()
            .met.to_numpy()
        )
        assert (rule.n_rows, rule.n_positive) == (
            mask.sum(),
            imputed.target[mask].sum(),
        )
        match_counts += mask
        predictions[mask] = rule.prediction
    assert (match_counts == 1).all()
    assert (
        brute_force.balanced_accuracy(imputed.target, predictions)
        > exact_balanced_tree_accuracy(regional) - 0.06
    )


def test_best_split_feature_ranks_in_top_three_importances(spark, medium_dir, regional):
    ranking = (
        models.top_importances(spark, medium_dir).toPandas().sort_values("rank_no")
    )
    features = brute_force.prepared(regional)
    target = regional.target.to_numpy()
    best_feature, _ = brute_force.find_best_split(
        features.to_numpy(), target, brute_force.class_weights(target)
    )
    assert (
        list(ranking.rank_no) == list(range(1, 16))
        and ranking.importance.is_monotonic_decreasing
    )
    assert (
        features.columns[best_feature] in list(ranking.feature_name[:3])
        and 0.8 < ranking.importance.sum() <= 1 + 1e-9
    )


def test_importances_cover_every_feature_and_sum_to_one(spark, awkward_dir):
    importances = (
        models.feature_importances(spark, awkward_dir)
        .toPandas()
        .set_index(["dataset", "feature_name"])
        .importance
    )
    for dataset, table in COHORT_TABLES.items():
        assert sorted(importances[dataset].index) == sorted(
            brute_force.prepared(read_pandas(awkward_dir, table)).columns
        )
        assert importances[dataset].sum() == pytest.approx(1)
    assert importances["Regional", "num__sw"] == 0


def test_oversampled_models_do_not_score_synthetic_rows(spark, medium_dir, regional):
    scored = models.balanced_classifier(spark, medium_dir).toPandas()
    assert (
        scored.model_name.nunique() == 2
        and (scored.groupby("row_id").split_side.nunique() == 1).all()
    )
    for _, model_scores in scored.groupby("model_name"):
        assert_holdout_performance(model_scores, regional)


@pytest.mark.parametrize(
    "query", [models.weighted_forest, models.weighted_boosted_trees]
)
def test_class_weighted_ensembles_are_comparable_to_baseline_on_holdout(
    spark, medium_dir, regional, query
):
    assert_holdout_performance(query(spark, medium_dir).toPandas(), regional)


def test_oversampled_training_set_is_independent_of_input_partitioning(
    spark, small_dir
):
    cohort_df = read_table(spark, small_dir, "global_cohort")
    feature_model = FeatureEstimator().fit(cohort_df)
    baseline_rows, repartitioned_rows = (
        oversampled(feature_model, df).rows.collect()
        for df in (cohort_df, cohort_df.repartition(5, "altitude"))
    )
    assert baseline_rows == repartitioned_rows


def test_logistic_grid_search_validates_each_original_row_once(spark, medium_dir):
    cohort = read_pandas(medium_dir, "global_cohort")
    folds = models.grid_search_logistic(spark, medium_dir).toPandas()
    candidates = folds.groupby("c")
    assert (
        len(folds) == 20
        and (
            candidates[["tn", "fp", "fn", "tp"]].sum().sum(axis=1) == len(cohort)
        ).all()
    )
    assert (folds.n_positive_total == cohort.target.sum()).all()
    np.testing.assert_allclose(folds.mean_recall, candidates.recall.transform("mean"))
    assert set(folds.c[folds.is_best]) == {candidates.mean_recall.first().idxmax()}
    reference_recall = np.mean(
        weighted_logistic_scores(cohort, cohort[cohort.target == 1]) > 0.5
    )
    np.testing.assert_allclose(folds.mean_recall, reference_recall, atol=0.04)


def test_tree_grid_search_lists_candidates_in_order_and_flags_best(
    spark, medium_dir, regional
):
    folds = models.grid_search_tree(spark, medium_dir).toPandas()
    candidates = folds.groupby("candidate_no").first()
    assert (
        len(folds) == 40
        and list(candidates.criterion) == ["gini"] * 4 + ["entropy"] * 4
    )
    assert list(candidates.max_depth.fillna(0)) == [5, 10, 15, 0] * 2
    assert set(folds.candidate_no[folds.is_best]) == {candidates.mean_recall.idxmax()}

    for counts, class_mask in (
        (folds.tn + folds.fp, regional.target == 0),
        (folds.fn + folds.tp, regional.target == 1),
    ):
        assert (
            counts.groupby(folds.candidate_no).sum() == class_mask.sum()
        ).all() and counts.max() - counts.min() <= 1
        assert (counts.groupby(folds.fold).nunique() == 1).all()
    np.testing.assert_allclose(folds.recall, folds.tp / (folds.fn + folds.tp))
    np.testing.assert_allclose(
        folds.mean_recall, folds.groupby("candidate_no").recall.transform("mean")
    )
    balanced_accuracy = (
        ((folds.recall + folds.tn / (folds.tn + folds.fp)) / 2)
        .groupby(folds.candidate_no)
        .mean()
    )
    assert (
        balanced_accuracy[[1, 5]]
        > exact_balanced_tree_accuracy(regional) - sampling_tolerance(regional.target)
    ).all()


def test_batch_and_streaming_scores_match(spark, medium_dir, children):
    batch_scores = (
        models.score_new_children(spark, medium_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    stream_scores = (
        streams.stream_scoring(spark, medium_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert (
        list(batch_scores.index) == list(stream_scores.index) == sorted(children.index)
        and batch_scores.score.notna().all()
    )
    assert (batch_scores.score - children.expected).abs().mean() < 0.05
    np.testing.assert_allclose(stream_scores.score, batch_scores.score, atol=1e-9)


def test_district_risk_is_mean_cohort_score_with_district_measures_substituted(
    spark, small_dir
):
    cohort_df = read_table(spark, small_dir, "global_cohort")
    districts_df = prepare_districts(read_table(spark, small_dir, "districts"))
    model = BalancedPipeline(Logistic(1.0, CONVERGENCE_TOLERANCE), class_weighted).fit(
        cohort_df
    )
    risks_df = compute_district_risks(model, cohort_df, districts_df)
    cohort_pdf = cohort_df.toPandas()
    assert_same_table(risks_df.drop("mean_score", "flagged_share"), districts_df)
    risks_pdf = risks_df.toPandas()
    for _, district in pd.concat(
        [risks_pdf[::100], risks_pdf[risks_pdf.altitude.isna()][:3]]
    ).iterrows():
        scores = weighted_logistic_scores(
            cohort_pdf, cohort_pdf.assign(**district[list(DISTRICT_MEASURES)])
        )
        actual = (district.mean_score, district.flagged_share)
        assert actual == pytest.approx((scores.mean(), np.mean(scores > 0.5)), abs=1e-5)


def test_unlabeled_records_are_scored_by_national_model(spark, medium_dir, tmp_path):
    scored_df = models.score_unlabeled_job(spark, medium_dir)
    records_df = scored_df.drop("score", "prediction")
    unlabeled_filter = "copy_no = 1 AND in_age AND plausible AND target IS NULL"
    expected_sql = f"WITH {ENRICHED_CTE} SELECT {', '.join(records_df.columns)} FROM enriched WHERE {unlabeled_filter}"
    assert_same_table(records_df, connect_duckdb(medium_dir).sql(expected_sql))
    scored_pdf = scored_df.toPandas()
    assert (
        scored_pdf.score
        - weighted_logistic_scores(read_pandas(medium_dir, "global_cohort"), scored_pdf)
    ).abs().mean() < 0.05
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()
    with pytest.raises(FileNotFoundError, match="Masivo_RegresionLogistica"):
        score_unlabeled_job(
            spark, RegistryTables(medium_dir), f"{tmp_path}/models", f"{tmp_path}/out"
        )


def test_reloaded_models_produce_identical_scores(spark, awkward_dir):
    scores = models.model_store(spark, awkward_dir).toPandas()
    row_counts = dict(scores.groupby("model_key").row_id.nunique())
    n_children = len(read_pandas(awkward_dir, "new_children"))
    assert row_counts == {
        "Regional_ArbolDecision": n_children,
        "Regional_RegresionLogistica": n_children,
    }
    assert (
        scores.score_before == scores.score_after
    ).all() and scores.score_after.between(0, 1).all()


def test_networks_are_ranked_by_mean_score(spark, medium_dir, children):
    ranking = (
        models.network_outreach_ranking(spark, medium_dir)
        .toPandas()
        .set_index("red")
        .sort_values("rank_no")
    )
    expected = children.groupby(children.red.fillna("DESCONOCIDO")).expected
    assert dict(ranking.n_children) == dict(expected.size())
    assert (
        list(ranking.rank_no) == list(range(1, len(ranking) + 1))
        and ranking.mean_score.is_monotonic_decreasing
    )
    assert (
        (ranking.mean_score - expected.mean()).abs() * ranking.n_children
    ).sum() / len(children) < 0.05
