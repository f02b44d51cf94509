"""Cumulative-link ordinal regression: ``P(grade > k) = sigmoid(x @ weights - thresholds[k])``.

All thresholds share one set of weights, so the cumulative probabilities never cross. With two
grades this reduces to logistic regression.
"""

from typing import NamedTuple

import numpy as np

from dialmart.llm.optimize import minimize, sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> "SparseRows":
        indices = matrix.nonzero()
        return cls(*indices, matrix[indices], matrix.shape)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def exceeding(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and grade ``k``. It is 0 for the highest grade."""
        return sigmoid(
            features.times(self.weights)[:, None] - np.append(self.thresholds, np.inf)
        )

    def expected_grade(self, exceedance_probs: np.ndarray) -> np.ndarray:
        return self.grades[0] + exceedance_probs[:, :-1] @ np.diff(self.grades)

    def median_grade(self, exceedance_probs: np.ndarray) -> np.ndarray:
        return self.grades[(exceedance_probs >= 0.5).sum(axis=1)]


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, penalty: float, *, lasso: bool = False
) -> OrdinalModel:
    """Fit an ordinal model by maximum likelihood with an L2 (ridge) ``penalty``.

    The grades are the distinct labels, or just 0 if there are none. With ``lasso``, the weights are
    parameterized as squares. This makes them non-negative and turns the penalty into an L1
    penalty, which drives unneeded weights to zero.
    """
    grades, levels = np.unique(labels.astype(np.int64), return_inverse=True)
    n_thresholds = len(grades) - 1
    n_features = features.shape[1]
    power = 2 if lasso else 1
    if n_thresholds < 1:
        return OrdinalModel(np.append(grades, 0)[:1], np.zeros(0), np.zeros(n_features))

    def compute_threshold_gaps(params: np.ndarray) -> np.ndarray:
        """Return the first threshold and the subsequent increments, kept positive by softplus."""
        return np.append(params[0], np.logaddexp(0, params[1:n_thresholds]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[n_thresholds:]
        bounds = np.concatenate(
            [[-np.inf], compute_threshold_gaps(params).cumsum(), [np.inf]]
        )
        score = features.times(raw_weights**power)
        lower = bounds[levels] - score
        upper = bounds[levels + 1] - score
        # Factor sigmoid(upper) - sigmoid(lower) into three terms to avoid numerical cancellation.
        gap_factor = np.maximum(-np.expm1(lower - upper), np.finfo(float).tiny)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = sigmoid(upper) - 1 / gap_factor

        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = grad_thresholds[::-1].cumsum()[::-1] * np.append(
            1, sigmoid(params[1:n_thresholds])
        )
        grad_raw_weights = (
            features.transposed().times(-grad_lower - grad_upper)
            * power
            * raw_weights ** (power - 1)
        )
        return loss + penalty * raw_weights @ raw_weights, np.append(
            grad_gaps, grad_raw_weights + 2 * penalty * raw_weights
        )

    fitted = minimize(
        objective, np.append(np.zeros(n_thresholds), np.full(n_features, 0.1))
    )
    return OrdinalModel(
        grades, compute_threshold_gaps(fitted).cumsum(), fitted[n_thresholds:] ** power
    )
