"""Queries for model training, tuning, persistence and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.functions.literals import constant_array
from hemalake.jobs import (
    calibration,
    end_to_end,
    evaluate,
    leakage,
    regions,
    scoring,
    thresholds,
    train,
)
from hemalake.jobs.inputs import RegistryTables, split_dataset
from hemalake.ml import trees, tuning
from hemalake.ml.classifiers import (
    GradientBoostedTrees,
    Classifier,
    RandomForest,
    Logistic,
    Tree,
    fit_classifiers,
)
from hemalake.ml.coefficients import build_coefficient_table
from hemalake.ml.features import FeatureEstimator
from hemalake.ml.pipelines import (
    BalancedPipeline,
    fit_pipelines,
    predict_labels,
    predict_scores,
)
from hemalake.ml.training_sets import class_weighted, unbalanced
from hemalake.operators.metrics import OUTCOMES
from hemalake.operators.sampling import SPLIT_SIDE, select_split
from hemalake.operators.unions import union_sources
from hemalake.plans.districts import prepare_districts
from hemalake.plans.prevalence import rank_outreach_areas
from hemalake.queries.datasets import regional_rows
from hemalake.queries.metrics import WANTED_RECALL_PERCENTS
from hemalake.registry import (
    COHORT_TABLES,
    GLOBAL_DATASET,
    LABEL,
    REGIONAL_DATASET,
    ROW_ID,
)
from hemalake.runtime import map_concurrently, new_scratch_dir
from hemalake.sources.stores import ModelStore, model_key
from hemalake.sources.tables import read_table, table_path

BASELINES = (Logistic(c=1.0), Tree("gini", max_depth=5))

_SCORED_COHORT_COLUMNS = (ROW_ID, SPLIT_SIDE, LABEL, "score", "prediction")


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression and a decision tree on both cohorts, then save and list the best models."""
    return train.train_job(
        spark, _cohort_paths(data_dir), new_scratch_dir(spark, "models")
    )


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the baseline models for both cohorts, then reload and evaluate them."""
    output_dir = new_scratch_dir(spark, "evaluation")
    cohort_paths = _cohort_paths(data_dir)
    train.fit_job(spark, cohort_paths, f"{output_dir}/models", BASELINES)
    return evaluate.evaluate_job(
        spark, cohort_paths, f"{output_dir}/models", f"{output_dir}/reports"
    )


def raw_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation, training and evaluation, from raw records to saved models and reports."""
    return end_to_end.raw_to_report_job(
        spark, RegistryTables(data_dir), new_scratch_dir(spark, "run")
    )


def leakage_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage inflates metrics when hemoglobin and diagnosis are kept as features."""
    return leakage.leakage_stress_job(regional_rows(spark, data_dir, keep_leakage=True))


def region_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline regional models, holding out one regional file at a time."""
    return regions.region_holdout_job(
        regional_rows(spark, data_dir), BASELINES, new_scratch_dir(spark, "regions")
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national logistic regression coefficients for each C in the grid, without class balancing."""
    cohort_df = _read_cohort(spark, data_dir, GLOBAL_DATASET)
    training_set = unbalanced(FeatureEstimator().fit(cohort_df), cohort_df)
    return build_coefficient_table(
        training_set, [candidate.c for candidate in tuning.LOGISTIC_GRID]
    )


def class_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional feature's coefficient and anemia odds ratio, using class weights instead of oversampling."""
    cohort_df = _read_cohort(spark, data_dir)
    coefficients_df = build_coefficient_table(
        class_weighted(FeatureEstimator().fit(cohort_df), cohort_df), [1.0]
    )
    return coefficients_df.selectExpr(
        "term", "weight", "exp(weight) AS odds_ratio", "objective"
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit depth-5 Gini and entropy trees on the national cohort and return their nodes with unscaled thresholds."""
    cohort_df = _read_cohort(spark, data_dir, GLOBAL_DATASET)
    training_set = unbalanced(FeatureEstimator().fit(cohort_df).unscaled(), cohort_df)
    criteria = ["gini", "entropy"]
    nodes_df = trees.node_table(
        training_set,
        fit_classifiers(
            training_set, [Tree(criterion, max_depth=5) for criterion in criteria]
        ),
    )
    return nodes_df.select(
        constant_array(criteria, "string")[F.col("tree_no")].alias("criterion"),
        *nodes_df.columns[1:],
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract decision rules from the class-balanced regional tree for health specialists to apply and audit."""
    cohort_df = _read_cohort(spark, data_dir)
    return trees.rule_table(
        BalancedPipeline(Tree("gini", max_depth=5)).fit(cohort_df), cohort_df
    )


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important encoded features of the class-balanced regional tree."""
    return trees.top_importances(
        _compute_feature_importances(spark, data_dir, REGIONAL_DATASET)
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of every encoded feature in each cohort's class-balanced tree."""

    def compute_importances(dataset: str) -> DataFrame:
        return _compute_feature_importances(spark, data_dir, dataset).select(
            F.lit(dataset).alias("dataset"), "*"
        )

    return union_sources(map_concurrently(spark, compute_importances, COHORT_TABLES))


def balanced_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every regional row with both baseline models, fitted on the oversampled training split."""
    split_df = split_dataset(_read_cohort(spark, data_dir))
    models = fit_pipelines(select_split(split_df, "train"), BASELINES)
    return union_sources(
        predict_labels(model, split_df).select(
            F.lit(classifier.model_name).alias("model_name"), *_SCORED_COHORT_COLUMNS
        )
        for classifier, model in zip(BASELINES, models)
    )


def weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every regional row with a class-weighted random forest fitted on the training split."""
    return _score_with_class_weights(spark, data_dir, RandomForest())


def weighted_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every regional row with class-weighted gradient-boosted trees fitted on the training split."""
    return _score_with_class_weights(spark, data_dir, GradientBoostedTrees())


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated recall for each regularization strength on the national cohort."""
    cv_results_df = _search_and_refit(
        spark, data_dir, GLOBAL_DATASET, tuning.LOGISTIC_GRID
    )
    total_positives_expr = "sum(tp + fn) OVER (PARTITION BY c) AS n_positive_total"
    return cv_results_df.selectExpr(
        "c", "fold", *OUTCOMES, "recall", total_positives_expr, "mean_recall", "is_best"
    )


def grid_search_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated recall for each tree depth and split criterion on the regional cohort."""
    cv_results_df = _search_and_refit(
        spark, data_dir, REGIONAL_DATASET, tuning.TREE_GRID
    )
    key_columns = ("candidate_no", "fold", "criterion", "max_depth")
    return cv_results_df.select(
        *key_columns, *OUTCOMES, "recall", "mean_recall", "is_best"
    )


def saved_regional_model(
    spark: SparkSession, data_dir: str, classifier: Classifier = Logistic(c=1.0)
) -> PipelineModel:
    """Fit a class-balanced model on the full regional cohort, save it and return the reloaded model."""
    model_dir = new_scratch_dir(spark, "models")
    train.fit_and_save(
        _read_cohort(spark, data_dir), [classifier], model_dir, REGIONAL_DATASET
    )
    return ModelStore(spark, model_dir).load(REGIONAL_DATASET, classifier.model_name)


def score_new_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new child's anemia probability and class with a saved model."""
    children_df = read_table(spark, data_dir, "new_children")
    return predict_labels(saved_regional_model(spark, data_dir), children_df).select(
        ROW_ID, "score", "prediction"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new child with a saved Gini tree, adding the matching decision rule and its support in the cohort."""
    return _score_with_explanations(spark, data_dir, Tree("gini", max_depth=5))


def explain_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `explain_scores`, but use a saved entropy tree. Leaves predicting the same class keep separate scores."""
    return _score_with_explanations(spark, data_dir, Tree("entropy", max_depth=5))


def score_unlabeled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved national model to score children excluded from training for lack of a usable diagnosis."""
    output_dir = new_scratch_dir(spark, "unlabeled")
    train.fit_and_save(
        _read_cohort(spark, data_dir, GLOBAL_DATASET),
        [Logistic(c=1.0)],
        f"{output_dir}/models",
        GLOBAL_DATASET,
    )
    return scoring.score_unlabeled_job(
        spark, RegistryTables(data_dir), f"{output_dir}/models", f"{output_dir}/scores"
    )


def district_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reference district with the national model, standardized to the cohort's age and sex distribution."""
    cohort_df = _read_cohort(spark, data_dir, GLOBAL_DATASET)
    districts_df = read_table(spark, data_dir, "districts")
    return scoring.compute_district_risks(
        BalancedPipeline(Logistic(c=1.0)).fit(cohort_df),
        cohort_df,
        prepare_districts(districts_df),
    )


def network_outreach_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank health networks by the mean score of their untested children."""
    model = BalancedPipeline(Logistic(c=1.0)).fit(_read_cohort(spark, data_dir))
    return rank_outreach_areas(
        predict_labels(model, read_table(spark, data_dir, "new_children"))
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new child with each regional model before and after a save/load round trip."""
    model_dir = new_scratch_dir(spark, "models")
    children_df = read_table(spark, data_dir, "new_children")
    fitted_models = train.fit_and_save(
        _read_cohort(spark, data_dir), BASELINES, model_dir, REGIONAL_DATASET
    )

    def score_round_trip(model_name: str) -> DataFrame:
        before_df = predict_scores(
            fitted_models[model_name], children_df, "score_before"
        )
        after_df = predict_scores(
            ModelStore(spark, model_dir).load(REGIONAL_DATASET, model_name),
            before_df,
            "score_after",
        )
        model_key_col = F.lit(model_key(REGIONAL_DATASET, model_name)).alias(
            "model_key"
        )
        return after_df.select(model_key_col, ROW_ID, "score_before", "score_after")

    return union_sources(map_concurrently(spark, score_round_trip, fitted_models))


def threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the threshold for each target recall varies across folds and regions, using out-of-fold scores."""
    return thresholds.threshold_stability_job(
        regional_rows(spark, data_dir), Logistic(c=1.0), WANTED_RECALL_PERCENTS
    )


def calibrated_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both saved models' raw scores and calibrated anemia probabilities for every cohort row and new child."""
    model_dir = new_scratch_dir(spark, "models")
    split_df = split_dataset(_read_cohort(spark, data_dir))
    calibration.calibrate_job(split_df, BASELINES, model_dir, REGIONAL_DATASET)
    tables = {
        COHORT_TABLES[REGIONAL_DATASET]: split_df,
        "new_children": read_table(spark, data_dir, "new_children"),
    }
    children_df = union_sources(
        df.withColumn("table_name", F.lit(table_name))
        for table_name, df in tables.items()
    )

    def predict_risks(classifier: Classifier) -> DataFrame:
        model = ModelStore(spark, model_dir).load(
            REGIONAL_DATASET, classifier.model_name
        )
        model_name_col = F.lit(classifier.model_name).alias("model_name")
        return predict_scores(model, children_df).select(
            model_name_col, "table_name", ROW_ID, SPLIT_SIDE, LABEL, "score", "risk"
        )

    return union_sources(map_concurrently(spark, predict_risks, BASELINES))


def _read_cohort(
    spark: SparkSession, data_dir: str, dataset: str = REGIONAL_DATASET
) -> DataFrame:
    return read_table(spark, data_dir, COHORT_TABLES[dataset])


def _cohort_paths(data_dir: str) -> dict[str, str]:
    return {
        dataset: table_path(data_dir, table) for dataset, table in COHORT_TABLES.items()
    }


def _compute_feature_importances(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    model = BalancedPipeline(Tree("gini", max_depth=10)).fit(
        _read_cohort(spark, data_dir, dataset)
    )
    return trees.feature_importances(spark, model)


def _score_with_explanations(
    spark: SparkSession, data_dir: str, tree: Tree
) -> DataFrame:
    model = saved_regional_model(spark, data_dir, tree)
    explanations_df = trees.explain_scores(
        model,
        _read_cohort(spark, data_dir),
        read_table(spark, data_dir, "new_children"),
    )
    return explanations_df.select(ROW_ID, "rule_text", "n_rows", "n_positive", "score")


def _score_with_class_weights(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    split_df = split_dataset(_read_cohort(spark, data_dir))
    model = BalancedPipeline(classifier, class_weighted).fit(
        select_split(split_df, "train")
    )
    return predict_labels(model, split_df).select(*_SCORED_COHORT_COLUMNS)


def _search_and_refit(
    spark: SparkSession, data_dir: str, dataset: str, grid: tuple[Classifier, ...]
) -> DataFrame:
    search_result = tuning.grid_search(_read_cohort(spark, data_dir, dataset), grid)
    train.save_models(
        search_result.rows,
        tuning.refit_best(search_result),
        new_scratch_dir(spark, "models"),
        dataset,
    )
    return search_result.table()
