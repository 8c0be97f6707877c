"""Estimate whether social program members have a lower anemia risk than comparable non-members.

Programs target poor, high-altitude districts where anemia is already common, so the crude risk ratio is confounded.
Each child is therefore weighted by the probability of belonging to the opposite group (overlap weights; Li, Morgan
and Zaslavsky, 2018). With a logistic regression as the propensity model, the weighted mean of every feature is
nearly equal across the two groups. Unmeasured confounders are not adjusted for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.ml.classifiers import Logistic
from hemalake.ml.coefficients import CONVERGENCE_TOLERANCE
from hemalake.ml.features import (
    INDICATORS_COL,
    SCALED_NUMERIC_COL,
    FeatureModel,
    FeatureEstimator,
    assemble_features,
)
from hemalake.ml.pipelines import predict_scores
from hemalake.ml.training_sets import unbalanced
from hemalake.operators.metrics import Z_95
from hemalake.operators.unions import union_sources
from hemalake.plans.records import AGE
from hemalake.registry import DISTRICT_MEASURES, LABEL, ROW_ID, SOCIAL_PROGRAMS
from hemalake.runtime import create_small_dataframe, map_concurrently, run_concurrently
from hemalake.sources.stores import publish_table

CONFOUNDERS = (AGE, "red", "sexo", *DISTRICT_MEASURES)

_GROUP_FILTERS = {"members": "is_member", "others": "NOT is_member"}
_WEIGHTED_SCHEMA = f"program_name string, is_member boolean, {LABEL} int, w double"
_MEANS_SCHEMA = "program_name string, side string, feature_name string, mean_before double, mean_after double"


def estimate_program_effects(
    children_df: DataFrame,
    out_dir: str,
    programs: Sequence[str] = SOCIAL_PROGRAMS,
    features: Sequence[str] = CONFOUNDERS,
) -> DataFrame:
    """Write and return the ``effects`` table: each program's risk ratio with a 95% confidence interval.

    Programs without both members and non-members are skipped, and children whose membership is neither 0 nor 1
    are excluded. Also writes a ``balance`` table with each group's unscaled feature means before and after weighting.
    """
    spark = children_df.sparkSession
    has_both_groups = children_df.selectExpr(
        *(f"any({name} = 1) AND any({name} = 0)" for name in programs)
    ).first()

    def compute_weights_and_balance(program: str) -> tuple[DataFrame, DataFrame]:
        valid_df = children_df.filter(F.col(program).isin(0, 1))
        train_df = valid_df.select(
            ROW_ID, *features, F.col(program).cast("int").alias(LABEL)
        )
        feature_model = FeatureEstimator().fit(train_df)
        model = PipelineModel(
            [
                feature_model,
                Logistic(1.0, CONVERGENCE_TOLERANCE).fit(
                    unbalanced(feature_model, train_df)
                ),
            ]
        )
        weighted_df = predict_scores(model, valid_df).select(
            F.lit(program).alias("program_name"),
            (F.col(program) == 1).alias("is_member"),
            F.abs(F.col(program) - F.col("score")).alias("w"),
            *(LABEL, *features),
        )
        return weighted_df, _compute_feature_means(
            feature_model.unscaled(), weighted_df
        ).withColumn("program_name", F.lit(program))

    results = map_concurrently(
        spark,
        compute_weights_and_balance,
        [name for name, usable in zip(programs, has_both_groups) if usable],
    )
    weighted_df = union_sources(
        [
            create_small_dataframe(spark, [], _WEIGHTED_SCHEMA),
            *(df for df, _ in results),
        ]
    )
    balance_df = union_sources(
        [
            create_small_dataframe(spark, [], _MEANS_SCHEMA),
            *(means_df for _, means_df in results),
        ]
    )
    effects_df, _ = run_concurrently(
        spark,
        lambda: publish_table(compute_risk_ratios(weighted_df), f"{out_dir}/effects"),
        lambda: publish_table(balance_df, f"{out_dir}/balance"),
    )
    return effects_df


def compute_risk_ratios(weighted_df: DataFrame) -> DataFrame:
    """Compute risk ratios per ``program_name`` from ``is_member``, ``target`` and the weight ``w``.

    The ratios are null if there are no cases among non-members. The confidence interval is null if either
    group has no cases.
    """
    risk = f"try_divide(sum(w * {LABEL}), sum(w))"
    sum_of_squares = f"pow(1 - {risk}, 2) * sum(w * w * {LABEL}) + pow({risk}, 2) * sum(w * w * (1 - {LABEL}))"
    variance = f"try_divide({sum_of_squares}, pow(sum(w * {LABEL}), 2))"
    group_stats = (
        f"count(*) AS n, avg({LABEL}) AS crude, {risk} AS risk, {variance} AS v"
    )
    ratio = "try_divide(members.risk, others.risk)"
    ci_factor = f"exp({Z_95} * sqrt(members.v + others.v))"
    return (
        weighted_df.groupBy("program_name", "is_member")
        .agg(F.expr(f"struct({group_stats}) AS facts"))
        .groupBy("program_name")
        .agg(
            *(
                F.expr(f"max(facts) FILTER (WHERE {condition}) AS {group}")
                for group, condition in _GROUP_FILTERS.items()
            )
        )
        .selectExpr(
            "program_name",
            *(f"{group}.n AS n_{group}" for group in _GROUP_FILTERS),
            "try_divide(members.crude, others.crude) AS crude_ratio",
            *(f"{group}.risk AS risk_{group}" for group in _GROUP_FILTERS),
            f"{ratio} AS risk_ratio",
            f"{ratio} / {ci_factor} AS ratio_low",
            f"{ratio} * {ci_factor} AS ratio_high",
        )
    )


def _compute_feature_means(model: FeatureModel, weighted_df: DataFrame) -> DataFrame:
    """Compute each group's feature means before and after weighting.

    The aggregation is sparse: only nonzero indicators are summed, regardless of the number of categories.
    """
    totals = {
        row.is_member: row
        for row in weighted_df.groupBy("is_member")
        .agg(F.count("*"), F.sum("w"))
        .collect()
    }
    numeric_expr = f"transform({SCALED_NUMERIC_COL}, (value, no) -> struct(no AS feature_no, value AS x))"
    indicator_expr = f"transform({INDICATORS_COL}, it -> struct(it.indicator_no + {len(model.numeric)} feature_no, it.value x))"
    sums_df = (
        assemble_features(model, weighted_df)
        .selectExpr(
            "is_member", "w", f"inline(concat({numeric_expr}, {indicator_expr}))"
        )
        .groupBy("feature_no")
        .pivot("is_member", [True, False])
        .agg(F.sum("x").alias("plain"), F.expr("sum(w * x)").alias("weighted"))
    )
    mean_structs = (
        F.struct(
            F.lit(group).alias("side"),
            (F.zeroifnull(f"{is_member}_plain") / totals[is_member][1]).alias(
                "mean_before"
            ),
            (F.zeroifnull(f"{is_member}_weighted") / totals[is_member][2]).alias(
                "mean_after"
            ),
        )
        for group, is_member in zip(_GROUP_FILTERS, (True, False))
    )
    named_sums_df = model.feature_table(weighted_df.sparkSession).join(
        sums_df, "feature_no", "left"
    )
    return named_sums_df.select("feature_name", F.inline(F.array(*mean_structs)))
