"""Binary classification metrics derived from confusion matrix counts.

`count_outcomes` reduces scored rows to ``tn``, ``fp``, ``fn`` and ``tp`` per model in one aggregation.
All other operators here except `calibration_curve` take those counts as input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_TOTAL_COUNT_SQL = "(tn + fp + fn + tp)"


def predicted_class(score: Column) -> Column:
    """Return 1 for scores above 0.5, and 0 for scores at or below it."""
    return (score > 0.5).cast("int")


def count_outcomes(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    label: str = "target",
    prediction: str = "prediction",
) -> DataFrame:
    """Count true and false negatives and positives per key, including zero counts. Supports streaming DataFrames."""
    return scored_df.groupBy(*keys).agg(
        *(
            F.expr(
                f"count_if({label} = {actual} AND {prediction} = {predicted}) AS {name}"
            )
            for name, (actual, predicted) in OUTCOMES.items()
        )
    )


def with_metrics(counts_df: DataFrame, *metric_names: str) -> DataFrame:
    """Add the requested metrics: 'accuracy', or 'precision', 'recall' and 'f1' for class 1. 0/0 evaluates to 0."""
    formulas = {
        **_class_metrics_sql("tp", "fp", "fn"),
        "accuracy": _safe_divide_sql("tn + tp", _TOTAL_COUNT_SQL),
    }
    return counts_df.selectExpr(
        "*", *(f"{formulas[name]} AS {name}" for name in metric_names)
    )


def confusion_matrix(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the counts into one row per confusion matrix cell."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return counts_df.selectExpr(
        *keys, f"stack(4, {stack_args}) AS (target, prediction, n_rows)"
    )


def classification_report(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages."""
    negative_metrics = list(_class_metrics_sql("tn", "fn", "fp").values())
    positive_metrics = list(_class_metrics_sql("tp", "fp", "fn").values())
    metric_pairs = list(zip(negative_metrics, positive_metrics))
    report_lines = {
        "0": [*negative_metrics, "tn + fp"],
        "1": [*positive_metrics, "fn + tp"],
        "accuracy": [
            "NULL",
            "NULL",
            _safe_divide_sql("tn + tp", _TOTAL_COUNT_SQL),
            _TOTAL_COUNT_SQL,
        ],
        "macro avg": [
            *(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs),
            _TOTAL_COUNT_SQL,
        ],
        "weighted avg": [
            *(
                _safe_divide_sql(
                    f"{neg} * (tn + fp) + {pos} * (fn + tp)", _TOTAL_COUNT_SQL
                )
                for neg, pos in metric_pairs
            ),
            _TOTAL_COUNT_SQL,
        ],
    }
    stack_args = ", ".join(
        f"'{line}', {', '.join(values)}" for line, values in report_lines.items()
    )
    return counts_df.selectExpr(
        *keys,
        f"stack(5, {stack_args}) AS (report_line, precision, recall, f1, support)",
    )


def rank_by_recall(
    counts_df: DataFrame, group_column: str, model_column: str
) -> DataFrame:
    """Rank the models in each group by class 1 recall. Ties are broken by model name, so ranks are unique."""
    rank_window = Window.partitionBy(group_column).orderBy(
        F.desc("recall"), model_column
    )
    return with_metrics(counts_df, "recall", "precision").select(
        group_column,
        model_column,
        F.col("fn").alias("n_missed"),
        "recall",
        "precision",
        F.row_number().over(rank_window).alias("rank_no"),
    )


def calibration_curve(
    scored_df: DataFrame, keys: Sequence[str], label: str = "target", n_bins: int = 10
) -> DataFrame:
    """Return the mean score and positive rate per key and score bin, plus each key's expected calibration error."""
    bins_df = scored_df.groupBy(
        *keys, F.expr(f"int(least(floor(score * {n_bins}), {n_bins - 1})) AS band_no")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({label} = 1) AS n_positive"),
        F.expr("avg(score) AS mean_score"),
        F.expr(f"count_if({label} = 1) / count(*) AS observed_share"),
    )
    key_window = Window.partitionBy(*keys)
    error = F.expr("sum(n_rows * abs(mean_score - observed_share))").over(
        key_window
    ) / F.sum("n_rows").over(key_window)
    return bins_df.withColumns(
        {
            "inflation": F.try_divide("mean_score", "observed_share"),
            "calibration_error": error,
        }
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0.0D)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
        "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
        "f1": _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
