"""A linear-chain conditional random field (CRF) that labels each sequence step as keep or drop."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from dialmart.llm.optimize import minimize
from dialmart.llm.ordinal import SparseRows


class ChainModel(NamedTuple):
    """Feature weights for the keep label, and scores indexed as ``transitions[prev][next]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, step_features: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to drop."""
        (drop_to_drop, drop_to_keep), (keep_to_drop, keep_to_keep) = self.transitions
        drop_score = 0.0
        keep_score = -np.inf
        backpointers = []
        for features in step_features:
            backpointers.append(
                (
                    keep_score + keep_to_drop > drop_score + drop_to_drop,
                    keep_score + keep_to_keep > drop_score + drop_to_keep,
                )
            )
            drop_score, keep_score = max(
                drop_score + drop_to_drop, keep_score + keep_to_drop
            ), max(drop_score + drop_to_keep, keep_score + keep_to_keep)
            keep_score += sum(self.weights.get(feature, 0.0) for feature in features)

        label, labels = keep_score > drop_score, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_chain(
    features: SparseRows,
    feature_names: list[str],
    labels: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
) -> ChainModel:
    """Fit the CRF by maximizing conditional likelihood with an L2 ``penalty``.

    ``features`` and ``labels`` have one row per step, for concatenated sequences of the given
    ``lengths``. Each sequence starts from an implicit drop state.
    """
    starts = (lengths.cumsum() - lengths)[lengths > 0]
    # Group row indices by step: the first row of every sequence, then the second, and so on.
    rows_by_step = [
        starts[lengths[lengths > 0] > step] + step
        for step in range(lengths.max(initial=0))
    ]
    prev_labels = np.roll(labels, 1)
    prev_labels[starts] = False
    observed = np.append(
        np.bincount(2 * prev_labels + labels, None, 4),
        features.transposed().times(labels),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features.times(params[4:])[:, None, None] * [0, 1]
        log_partition, marginals = _pair_marginals(
            params[:4].reshape(2, 2) + emissions, rows_by_step
        )
        keep_probs = marginals[:, :, 1].sum(axis=1)
        expected = np.append(
            marginals.sum(axis=0), features.transposed().times(keep_probs)
        )
        loss = log_partition - params @ observed + penalty / 2 * params @ params
        return loss, expected - observed + penalty * params

    fitted_params = minimize(
        objective, np.zeros(4 + len(feature_names)), tolerance=1e-5
    )
    weights = dict(zip(feature_names, fitted_params[4:].tolist(), strict=True))
    return ChainModel(weights, fitted_params[:4].reshape(2, 2).tolist())


def _pair_marginals(
    scores: np.ndarray, rows_by_step: list[np.ndarray]
) -> tuple[float, np.ndarray]:
    """Compute the log partition function and transition marginals using forward-backward."""
    prev_forward = np.tile([0.0, -np.inf], (len(scores), 1))
    forward = np.zeros_like(prev_forward)
    backward = np.zeros_like(prev_forward)
    for step, rows in enumerate(rows_by_step):
        if step:
            prev_forward[rows] = forward[rows - 1]
        forward[rows] = np.logaddexp(
            *(prev_forward[rows, :, None] + scores[rows]).swapaxes(0, 1)
        )
    for rows in reversed(rows_by_step[1:]):
        backward[rows - 1] = np.logaddexp(
            *(scores[rows] + backward[rows, None]).transpose(2, 0, 1)
        )
    log_partitions = np.logaddexp(*(forward + backward).T)
    marginals = np.exp(
        prev_forward[:, :, None]
        + scores
        + backward[:, None]
        - log_partitions[:, None, None]
    )
    return sum(log_partitions[rows].sum() for rows in rows_by_step[:1]), marginals
