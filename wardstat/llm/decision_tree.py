"""A binary classification tree that splits on Gini impurity (Breiman et al., 1984)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows whose ``feature`` is at most ``threshold`` go ``below``. Leaves are plain booleans."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int = 2
) -> Split | bool:
    """Fit a tree to a feature matrix with one row per boolean label. Ties go to the first split."""
    n_positive = int(labels.sum())
    majority_label = 2 * n_positive >= len(labels)
    if max_depth == 0 or n_positive in (0, len(labels)):
        return majority_label
    splits = [_find_best_split(column, labels, min_leaf) for column in features.T]
    feature = min(range(len(splits)), key=lambda i: splits[i][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_label
    is_below = features[:, feature] <= threshold
    below, above = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_below, ~is_below)
    )
    return below if below == above else Split(feature, threshold, below, above)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the lowest weighted impurity for one feature and the threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_below = np.flatnonzero(values[1:] > values[:-1]) + 1
    n_below = n_below[(n_below >= min_leaf) & (len(values) - n_below >= min_leaf)]
    if not len(n_below):
        return np.inf, 0.0
    pos_below = cum_positives[n_below - 1]
    pos_above = cum_positives[-1] - cum_positives[n_below - 1]
    impurity = pos_below * (1 - pos_below / n_below) + pos_above * (
        1 - pos_above / (len(values) - n_below)
    )
    split_idx = n_below[impurity.argmin()]
    return float(impurity.min()), float(values[split_idx - 1] + values[split_idx]) / 2


def predict(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    """Predict the label of each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_below = features[:, tree.feature] <= tree.threshold
    labels = np.empty(len(features), bool)
    labels[is_below], labels[~is_below] = predict(
        tree.below, features[is_below]
    ), predict(tree.above, features[~is_below])
    return labels
