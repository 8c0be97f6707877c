"""Tests and assertion helpers for classification reports and ROC curves."""

import numpy as np
import pytest

from hemalake.operators import metrics
from tests.compare import collect_sorted_rows

# Maps each confusion matrix (tn, fp, fn, tp) to the expected (precision, recall, F1) of each report row.
KNOWN_REPORTS = {
    (55613, 3369, 6978, 13449): {
        "0": (0.8885, 0.9429, 0.9149),
        "1": (0.7997, 0.6584, 0.7222),
        "accuracy": (None, None, 0.8697),
        "macro avg": (0.8441, 0.8006, 0.8185),
        "weighted avg": (0.8657, 0.8697, 0.8653),
    },
    (39612, 19370, 5377, 15050): {
        "0": (0.8805, 0.6716, 0.7620),
        "1": (0.4372, 0.7368, 0.5488),
        "accuracy": (None, None, 0.6884),
        "macro avg": (0.6589, 0.7042, 0.6554),
        "weighted avg": (0.7665, 0.6884, 0.7071),
    },
    (3, 0, 0, 0): {
        "0": (1, 1, 1),
        "1": (0, 0, 0),
        "accuracy": (None, None, 1),
        "macro avg": (0.5, 0.5, 0.5),
        "weighted avg": (1, 1, 1),
    },
}


@pytest.mark.parametrize("matrix", KNOWN_REPORTS)
def test_classification_report_matches_known_values(spark, matrix):
    tn, fp, fn, _ = matrix
    scored_df = spark.range(sum(matrix)).selectExpr(
        f"int(id >= {tn + fp}) AS target",
        f"int((id >= {tn} AND id < {tn + fp}) OR id >= {tn + fp + fn}) AS prediction",
    )
    counts = metrics.count_outcomes(scored_df)
    assert (
        tuple(
            n_rows
            for *_, n_rows in collect_sorted_rows(metrics.confusion_matrix(counts))
        )
        == matrix
    )
    report = {
        row.report_line: row[1:4]
        for row in metrics.classification_report(counts).collect()
    }
    assert report == {
        label: pytest.approx(values, abs=5e-5)
        for label, values in KNOWN_REPORTS[matrix].items()
    }


def assert_approximates_curve(scored, approx_curve) -> None:
    thresholds = np.unique(scored.score)
    scores_by_class = [
        np.sort(scored.score[scored.target == label]) for label in (0, 1)
    ]
    exact_points = np.column_stack(
        [
            1 - np.searchsorted(scores, thresholds) / len(scores)
            for scores in scores_by_class
        ]
    )
    approx_points = approx_curve[["fpr", "tpr"]].to_numpy()
    assert (
        len(approx_curve) <= 500
        and approx_curve.threshold.isin(thresholds).all()
        and approx_curve.threshold.min() == thresholds[0]
    )
    np.testing.assert_allclose(
        approx_points,
        exact_points[np.searchsorted(thresholds, approx_curve.threshold)],
        atol=1e-12,
    )
    assert (
        max(np.abs(approx_points - point).max(axis=1).min() for point in exact_points)
        <= 0.01
    )
