"""A linear support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count
ratio between the classes, and the vector is L2-normalized to remove the effect of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

FOLDS = 4
# The solver stops when no dual variable's absolute projected gradient exceeds this value.
TOLERANCE = 0.02
MAX_SWEEPS = 100_000
# Value of the constant feature used to fit the intercept.
INTERCEPT = 0.5


@dataclass(frozen=True)
class Hyperplane:
    """A linear decision boundary over binary features scaled by `ratios`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, dim: int, cost: float
    ) -> Self:
        ratios = log_count_ratios(texts, labels, dim)
        values = [_l2_normalize(ratios[features]) for features in texts]
        weights, bias = dual_coordinate_descent(
            texts, values, np.where(labels, 1, -1), dim, cost
        )
        return cls(ratios, weights, bias)

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _l2_normalize(self.ratios[features]))
            + self.bias
        )


@dataclass(frozen=True)
class NbSvm:
    """A linear SVM with Platt scaling to convert margins into positive-class probabilities."""

    separator: Hyperplane
    slope: float
    offset: float

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, dim: int, cost: float
    ) -> Self:
        """Fit the SVM and calibrate its probabilities on out-of-fold margins."""
        if labels.all() or not labels.any():
            zeros = np.zeros(dim, np.float32)
            prior_odds = (labels.sum() + 1) / ((~labels).sum() + 1)
            return cls(Hyperplane(zeros, zeros, 0.0), 0.0, float(np.log(prior_odds)))
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
        margins = np.zeros(len(texts))
        for fold in range(FOLDS):
            train_idx, val_idx = np.flatnonzero(fold_ids != fold), np.flatnonzero(
                fold_ids == fold
            )
            fold_model = Hyperplane.fit(
                [texts[i] for i in train_idx], labels[train_idx], dim, cost
            )
            margins[val_idx] = [fold_model.margin(texts[i]) for i in val_idx]
        return cls(
            Hyperplane.fit(texts, labels, dim, cost), *platt_scaling(margins, labels)
        )

    def chances(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        margins = np.array([self.separator.margin(features) for features in texts])
        return _logistic(self.slope * margins + self.offset)


def log_count_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray, dim: int
) -> np.ndarray:
    """Return log(p / q) of each feature's smoothed frequency in the two classes, or 0 if unseen."""
    counts = np.zeros((2, dim), np.float32)
    for features, label in zip(texts, labels):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    neg_freq, pos_freq = smoothed / smoothed.sum(
        axis=1, keepdims=True, dtype=np.float64
    )
    ratios = np.zeros(dim, np.float32)
    ratios[seen] = np.log(pos_freq / neg_freq)
    return ratios


def dual_coordinate_descent(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    dim: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising |w|² / 2 + cost * hinge loss (Hsieh et al., 2008).

    Rows are sparse. After a full sweep, the active set shrinks to the updated rows until they
    converge. Returns once a full sweep is within `TOLERANCE`, and raises after `MAX_SWEEPS`.
    """
    weights = np.zeros(dim)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [float(row @ row) + INTERCEPT**2 for row in values]
    rng = np.random.RandomState(0)
    all_rows = np.arange(len(signs))
    active = all_rows
    for _ in range(MAX_SWEEPS):
        updated, max_gradient = [], 0.0
        for i in rng.permutation(active):
            gradient = signs[i] * (weights[indices[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step, duals[i] = (dual - duals[i]) * signs[i], dual
                weights[indices[i]] += step * values[i]
                bias += step * INTERCEPT**2
                updated.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= TOLERANCE and len(active) == len(all_rows):
            return weights, float(bias)
        active = all_rows if max_gradient <= TOLERANCE else np.array(updated)
    raise RuntimeError(f"the classifier has not converged after {MAX_SWEEPS} sweeps")


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels and return its slope and offset (Platt, 1999).

    Each step divides the gradient by an upper bound on the curvature, so it cannot overshoot.
    """
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    scaled_pinv = 4 * np.linalg.pinv(inputs)
    params = np.zeros(2)
    step = np.ones(2)
    while np.abs(inputs @ step).max() > 1e-6:
        step = scaled_pinv @ (targets - _logistic(inputs @ params))
        params += step
    return float(params[0]), float(params[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)
