"""Small gradient-boosted trees and logistic regression, fitted on a bounded sample and applied as Spark SQL.

Samples have a few thousand rows and a few dozen features. Fitting them on the driver is faster than running one Spark
job; only the compiled expressions are evaluated on the full corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Feature index, comparison (True for `> threshold`, False for `<= threshold`) and threshold.
Condition = tuple[int, bool, float]

_THRESHOLDS_PER_FEATURE = 48
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Node:
    """A leaf with a `value`, or a split that sends rows with `feature <= threshold` to `low`."""

    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def values(self, features: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.threshold
        return np.where(is_low, self.low.values(features), self.high.values(features))

    def sql(self, feature_names: Sequence[str]) -> str:
        if self.low is None:
            return f"{self.value!r}D"
        return f"IF({feature_names[self.feature]} <= {self.threshold!r}D, {self.low.sql(feature_names)}, {self.high.sql(feature_names)})"

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path from this node to each of its descendants."""
        if self.low is not None:
            for is_above, child in ((False, self.low), (True, self.high)):
                condition = (self.feature, is_above, self.threshold)
                yield (condition,)
                yield from ((condition, *subpath) for subpath in child.paths())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    depth: int,
    rate: float,
    feature_share: float,
    seed: int = 0,
) -> list[Node]:
    """Fit gradient-boosted trees whose outputs sum to the label's log-odds, each on a random subset of the features."""
    rng = np.random.default_rng(seed)
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(thresholds, features.T)
    ]

    def build_tree(rows: np.ndarray, remaining_depth: int) -> Node:
        neg_grad, hess = residuals[rows], hessians[rows]
        best_gain = _split_gain(neg_grad.sum(), hess.sum()) + 1e-6
        best_split = None
        for feature in sampled_features if remaining_depth else ():
            low_neg_grad, low_hess = (
                np.bincount(bins[feature][rows], stat).cumsum()[:-1]
                for stat in (neg_grad, hess)
            )
            gains = _split_gain(low_neg_grad, low_hess) + _split_gain(
                neg_grad.sum() - low_neg_grad, hess.sum() - low_hess
            )
            if gains.size and gains.max() > best_gain:
                tied_bins = np.flatnonzero(gains == gains.max())
                best_gain = gains.max()
                best_split = (int(feature), tied_bins[len(tied_bins) // 2])
        if best_split is None:
            return Node(float(rate * neg_grad.sum() / (hess.sum() + _LEAF_L2_PENALTY)))
        feature, split_bin = best_split
        is_low = bins[feature][rows] <= split_bin
        children = build_tree(rows[is_low], remaining_depth - 1), build_tree(
            rows[~is_low], remaining_depth - 1
        )
        return Node(0.0, feature, float(thresholds[feature][split_bin]), *children)

    trees, margins = [], np.zeros(len(labels))
    for _ in range(rounds):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        trees.append(build_tree(np.arange(len(labels)), depth))
        margins += trees[-1].values(features)
    return trees


def _split_gain(neg_grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    return neg_grad_sum**2 / (hess_sum + _LEAF_L2_PENALTY)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, limited to evenly spaced quantiles plus the widest gaps."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) <= _THRESHOLDS_PER_FEATURE:
        return midpoints
    quantile_idx = np.linspace(0, len(midpoints) - 1, _THRESHOLDS_PER_FEATURE).astype(
        int
    )
    return midpoints[np.union1d(quantile_idx, np.argsort(np.diff(values))[-8:])]


def fit_lasso_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, max_iter: int = 200
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus `penalty` times the L1 norm of the weights.

    Uses coordinate descent with one damped Newton step per coordinate. Zero weights are revisited every tenth iteration.
    """
    columns = np.vstack([np.ones(len(targets), features.dtype), features.T])
    weights = np.zeros(len(columns))
    margins = np.zeros(len(targets))
    probs = sigmoid(margins)
    for iteration in range(max_iter):
        is_full_pass = iteration % 10 == 0
        max_change = 0.0
        for j in range(len(columns)) if is_full_pass else np.flatnonzero(weights):
            column = columns[j].astype(float)
            hess = (column * column) @ (probs * (1 - probs)) / len(targets) + 1e-9
            unpenalised = weights[j] + column @ (targets - probs) / len(targets) / hess
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - (penalty / hess if j else 0), 0
            )
            step_limit = 1 / max(np.abs(column).max(), 1e-9)
            if step := np.clip(soft_thresholded - weights[j], -step_limit, step_limit):
                weights[j] += step
                margins += step * column
                probs = sigmoid(margins)
                max_change = max(max_change, abs(step))
        if is_full_pass and max_change < 1e-4:
            break
    return float(weights[0]), weights[1:]
