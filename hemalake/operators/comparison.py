"""Paired significance tests for models scored on the same cases.

Recall is compared with McNemar's test, and ROC AUC with the test of DeLong, DeLong and Clarke-Pearson (1988). The
latter needs each case's placement value: the fraction of the opposite class that a model ranks correctly against
it. Placement values come from cumulative counts over the distinct scores, which avoids comparing cases pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.operators.lookup import join_skewed
from hemalake.operators.metrics import Z_95, predicted_class
from hemalake.operators.ordering import get_rows_per_range
from hemalake.operators.roc import Thresholds
from hemalake.runtime import materialize

_SIDES = ("a", "b")


def compare_models(scores_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare recall and AUC per key and pair of models that scored the same ``case_id`` and ``target``.

    ``scores_df`` has one ``score`` per key, ``model_name`` and case. ``only_a`` and ``only_b`` count the positives
    detected by only one model. A winner is reported when the difference is significant at the 5% level. The AUCs
    are null if only one class is present, and the standard error of their difference is null if either class has
    fewer than two cases.
    """
    pair_keys = [*keys, "model_a", "model_b"]
    placements_df = _with_placements(_count_paired_cases(scores_df, keys), pair_keys)
    prediction_diff = predicted_class(F.col("score_a")) - predicted_class(
        F.col("score_b")
    )
    sum_of_squares_sql = "(sum(count * d * d) - pow(sum(count * d), 2) / sum(count))"
    class_stats_df = (
        placements_df.withColumn("d", F.expr("placement_a - placement_b"))
        .groupBy(*pair_keys, "target")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.when(prediction_diff > 0, F.col("count"))).alias("only_a"),
            F.sum(F.when(prediction_diff < 0, F.col("count"))).alias("only_b"),
            *(
                F.expr(f"sum(count * placement_{side}) / sum(count) AS auc_{side}")
                for side in _SIDES
            ),
            F.expr(
                f"try_divide(abs({sum_of_squares_sql}) / sum(count), sum(count) - 1) AS squared_error"
            ),
        )
    )
    positive_class_columns = ("only_a", "only_b", "auc_a", "auc_b")
    pair_stats_df = class_stats_df.groupBy(*pair_keys).agg(
        F.expr("sum(n * target) AS n_positive"),
        F.expr("sum(n * (1 - target)) AS n_negative"),
        *(
            F.expr(f"max({name}) FILTER (WHERE target = 1) AS {name}")
            for name in positive_class_columns
        ),
        F.expr(
            "if(count(squared_error) = 2, sqrt(sum(squared_error)), NULL) AS auc_se"
        ),
    )
    return pair_stats_df.fillna(0, ["only_a", "only_b"]).selectExpr(
        *(*pair_keys, "n_positive", "n_negative", "only_a", "only_b"),
        f"{_winner_sql('only', 'sqrt(only_a + only_b)')} AS recall_winner",
        *("auc_a", "auc_b", "auc_se"),
        f"{_winner_sql('auc', 'auc_se')} AS auc_winner",
    )


def _count_paired_cases(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count cases by key, model pair, target and score pair."""
    join_keys = [*keys, "case_id", "target"]
    a_df, b_df = (
        scores_df.selectExpr(
            *join_keys, f"model_name AS model_{side}", f"score AS score_{side}"
        )
        for side in _SIDES
    )
    paired_df = (
        a_df.join(b_df.hint("merge"), join_keys)
        .filter("model_a < model_b")
        .drop("case_id")
    )
    return materialize(paired_df.groupBy(*paired_df.columns).count())


def _with_placements(cases_df: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    unpivoted_df = cases_df.selectExpr(
        "*", "stack(2, 'a', score_a, 'b', score_b) AS (side, threshold)"
    )
    counts_df = unpivoted_df.groupBy(*pair_keys, "side", "threshold").agg(
        F.expr("sum(count * (1 - target)) AS negatives"),
        F.expr("sum(count * target) AS positives"),
        (F.count("*") > get_rows_per_range(cases_df.sparkSession)).alias("is_hot"),
    )
    negative_placement_sql = (
        "try_divide(positives_running - positives / 2, positives_total)"
    )
    positive_placement_sql = "try_divide(negatives_total - negatives_running + negatives / 2, negatives_total)"
    placements_df = materialize(
        Thresholds(counts_df, [*pair_keys, "side"]).points.selectExpr(
            *pair_keys,
            "side",
            "threshold",
            "is_hot",
            f"array({negative_placement_sql}, {positive_placement_sql}) AS by_class",
        )
    )

    def join_placements(df: DataFrame, side: str) -> DataFrame:
        side_df = placements_df.filter(F.col("side") == side).withColumnRenamed(
            "threshold", f"score_{side}"
        )
        joined_df = join_skewed(
            df, side_df, [*pair_keys, f"score_{side}"], F.col("is_hot")
        )
        return joined_df.selectExpr(
            *df.columns, f"by_class[target] AS placement_{side}"
        )

    return join_placements(materialize(join_placements(cases_df, "a")), "b")


def _winner_sql(metric: str, std_error_sql: str) -> str:
    better_model_sql = f"if({metric}_a > {metric}_b, model_a, model_b)"
    return f"if(abs({metric}_a - {metric}_b) > {Z_95} * {std_error_sql}, {better_model_sql}, NULL)"
