"""Brute-force NumPy reference implementations for validating the distributed ML steps."""

from __future__ import annotations

import numpy as np
import pandas as pd

NON_FEATURE_COLUMNS = [
    "row_id",
    "target",
    "source_file",
    "received_at",
    "split_side",
    "fold",
]


def prepared(
    train_df: pd.DataFrame, df: pd.DataFrame | None = None, scaled: bool = True
) -> pd.DataFrame:
    """Build the feature matrix for ``df`` using preprocessing statistics from ``train_df``."""
    df = train_df if df is None else df
    numeric_features, one_hot_features = {}, {}
    for name in train_df.columns.difference(NON_FEATURE_COLUMNS, sort=False):
        if train_df[name].dtype == object:
            for value in sorted(set(train_df[name].fillna("DESCONOCIDO"))):
                one_hot_features[f"cat__{name}_{value}"] = (
                    df[name].fillna("DESCONOCIDO") == value
                )
        elif train_df[name].notna().any():
            median = train_df[name].median()
            imputed = train_df[name].fillna(median)
            mean, scale = (
                (imputed.mean(), imputed.std(ddof=0) if imputed.nunique() > 1 else 1)
                if scaled
                else (0, 1)
            )
            numeric_features[f"num__{name}"] = (df[name].fillna(median) - mean) / scale
    return pd.DataFrame(numeric_features | one_hot_features, dtype=float)


def neighbor_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return the distances from each point to its ``k`` nearest neighbors, excluding itself."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )


def class_weights(target: np.ndarray) -> np.ndarray:
    return len(target) / (2 * np.bincount(target)[target])


def logistic_objective(
    x: np.ndarray, target: np.ndarray, weights: np.ndarray, c: float, row_weights=1.0
) -> float:
    """Compute the L2-regularized logistic loss. The last element of ``weights`` is the intercept."""
    log_odds = x @ weights[:-1] + weights[-1]
    return (
        c * np.sum(row_weights * np.logaddexp(0, (1 - 2 * target) * log_odds))
        + weights[:-1] @ weights[:-1] / 2
    )


def logistic_scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(x @ weights[:-1] + weights[-1])))


def fit_logistic(
    x: np.ndarray, target: np.ndarray, c: float = 1.0, row_weights=1.0
) -> np.ndarray:
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = logistic_scores(x, weights)
        gradient = c * design.T @ (row_weights * (p - target)) + penalty @ weights
        weights -= np.linalg.solve(
            c * (design.T * (row_weights * p * (1 - p))) @ design + penalty, gradient
        )
    return weights


def impurity(p: np.ndarray, criterion: str) -> np.ndarray:
    p = np.clip(p, 1e-300, 1 - 1e-16)
    return (
        2 * p * (1 - p)
        if criterion == "gini"
        else -p * np.log(p) - (1 - p) * np.log1p(-p)
    )


def find_best_split(
    x: np.ndarray, target: np.ndarray, weights: np.ndarray, criterion: str = "gini"
):
    """Search exhaustively for the (feature, threshold) that minimizes impurity. Return None if no split exists."""
    best_split, min_impurity = None, np.inf
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature])
        split_indices = np.flatnonzero(np.diff(x[order, feature]) > 0)
        if not split_indices.size:
            continue
        left_total = np.cumsum(weights[order])[split_indices]
        left_positive = np.cumsum((weights * target)[order])[split_indices]
        right_total = weights.sum() - left_total
        right_positive = weights @ target - left_positive
        impurities = left_total * impurity(
            left_positive / left_total, criterion
        ) + right_total * impurity(right_positive / right_total, criterion)
        if impurities.min() < min_impurity:
            best_split = (
                feature,
                x[order[split_indices[impurities.argmin()]], feature],
            )
            min_impurity = impurities.min()
    return best_split


def tree_predictions(
    x: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    depth: int,
    criterion: str = "gini",
):
    """Fit an exact greedy decision tree and return its predictions on the training set."""
    predictions = np.full(len(x), int(2 * (weights @ target) > weights.sum()))
    if depth and (split := find_best_split(x, target, weights, criterion)):
        left_mask = x[:, split[0]] <= split[1]
        for mask in (left_mask, ~left_mask):
            predictions[mask] = tree_predictions(
                x[mask], target[mask], weights[mask], depth - 1, criterion
            )
    return predictions


def weighted_logistic_scores(
    train_df: pd.DataFrame, test_df: pd.DataFrame
) -> np.ndarray:
    """Fit an exact logistic regression on ``train_df`` with balanced class weights and score ``test_df``."""
    target = train_df.target.to_numpy()
    weights = fit_logistic(
        prepared(train_df).to_numpy(), target, 1.0, class_weights(target)
    )
    return logistic_scores(prepared(train_df, test_df).to_numpy(), weights)


def weighted_tree_scores(
    train_df: pd.DataFrame, test_df: pd.DataFrame, depth: int
) -> np.ndarray:
    """Fit an exact greedy Gini tree on ``train_df`` with balanced class weights and score ``test_df``."""
    x_train = prepared(train_df).to_numpy()
    x_test = prepared(train_df, test_df).to_numpy()
    target = train_df.target.to_numpy()
    weights = class_weights(target)

    def score_subtree(indices: np.ndarray, remaining_depth: int) -> np.ndarray:
        if not remaining_depth or not (
            split := find_best_split(
                x_train[indices], target[indices], weights[indices]
            )
        ):
            return np.full(
                len(x_test), np.average(target[indices], weights=weights[indices])
            )
        feature, threshold = split
        left_mask = x_train[indices, feature] <= threshold
        child_scores = score_subtree(
            indices[left_mask], remaining_depth - 1
        ), score_subtree(indices[~left_mask], remaining_depth - 1)
        return np.where(x_test[:, feature] <= threshold, *child_scores)

    return score_subtree(np.arange(len(x_train)), depth)


def sampling_tolerance(target) -> float:
    """Return how far a metric may deviate from that of an exact fit, given the minority class size."""
    return 0.03 + 3 / np.sqrt(np.bincount(target).min())


def auc(target, scores) -> float:
    target = np.asarray(target)
    scores = np.asarray(scores)
    differences = scores[target == 1][:, None] - scores[target == 0]
    return float(np.mean(np.sign(differences) + 1) / 2)


def balanced_accuracy(target, predictions) -> float:
    target, predictions = np.asarray(target), np.asarray(predictions)
    return float(
        np.mean([np.mean(predictions[target == label] == label) for label in (0, 1)])
    )
