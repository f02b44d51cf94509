"""Exact Jaccard join of two bounded collections of sets, using an R-tree of count vectors.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017). Tokens are hashed into groups, and each set's per-group counts form a point. The
overlap of two sets is at most the sum of their element-wise minima. The same bound holds for a set
and the upper corner of a bounding box, so the search prunes boxes that can't reach the threshold.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from dialmart.llm.ragged import Ragged, concat_ranges

FANOUT = 8
TOKENS_PER_GROUP = 8
FEWEST_GROUPS, MOST_GROUPS = 16, 1024

_MAX_CELLS_PER_BATCH = 2**17


class _BoundingBoxes(NamedTuple):
    """One tree level: the upper corner and minimum set size of each bounding box."""

    corners: np.ndarray
    smallest: np.ndarray


class CountTree:
    """A packed R-tree in which each box covers up to ``FANOUT`` consecutive child boxes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        self._levels = [_BoundingBoxes(points[self._order], sizes[self._order])]
        while len((top := self._levels[0]).corners) > FANOUT:
            starts = np.arange(0, len(top.corners), FANOUT)
            corners = np.maximum.reduceat(top.corners, starts)
            self._levels.insert(
                0, _BoundingBoxes(corners, np.minimum.reduceat(top.smallest, starts))
            )

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, indexed set) pairs whose upper bound meets the threshold."""
        queries = np.arange(len(points))
        boxes = np.zeros(len(points), np.int64)
        for level in self._levels:
            child_counts = np.minimum(len(level.corners) - FANOUT * boxes, FANOUT)
            queries = np.repeat(queries, child_counts)
            boxes = concat_ranges(FANOUT * boxes, child_counts)
            max_overlap = _pairwise_row_sums(
                np.minimum, points, queries, level.corners, boxes
            )
            is_candidate = _meets_threshold(
                threshold, max_overlap, sizes[queries] + level.smallest[boxes]
            )
            queries = queries[is_candidate]
            boxes = boxes[is_candidate]
        return queries, self._order[boxes]


def find_similar_pairs(
    sets: Ragged,
    indexed_rows: np.ndarray,
    probe_rows: np.ndarray | None,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of similar (indexed, probe) pairs. Self-join if ``probe_rows`` is None."""
    sizes = sets.lengths
    points, bitsets = _encode_sets(sets)
    query_rows = indexed_rows if probe_rows is None else probe_rows
    tree = CountTree(points[indexed_rows], sizes[indexed_rows])
    queries, candidates = tree.search(points[query_rows], sizes[query_rows], threshold)
    left = indexed_rows[candidates]
    right = query_rows[queries]
    if probe_rows is None:
        left, right = left[left < right], right[left < right]
    overlap = _pairwise_row_sums(
        lambda a, b: np.bitwise_count(a & b), bitsets, left, bitsets, right
    )
    is_similar = _meets_threshold(threshold, overlap, sizes[left] + sizes[right])
    return left[is_similar], right[is_similar]


def component_labels(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    labels = np.arange(num_rows)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _encode_sets(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as a count vector and a bitset, omitting tokens found in only one set."""
    num_sets = len(sets.lengths)
    _, token_ids, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = token_counts[token_ids] > 1
    rows = sets.row_numbers()[is_shared]
    columns = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]

    num_groups = min(
        max(len(rows) // (num_sets * TOKENS_PER_GROUP), FEWEST_GROUPS), MOST_GROUPS
    )
    cells = rows * num_groups + sets.values[is_shared].view(np.int64) % num_groups
    points = (
        np.bincount(cells, None, num_sets * num_groups)
        .astype(np.int32)
        .reshape(num_sets, num_groups)
    )

    bitsets = np.zeros((num_sets, columns.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (rows, columns // 64), np.uint64(1) << (columns % 64).view(np.uint64)
    )
    return points, bitsets


def _packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows so nearby points share a box, recursively splitting on the max-variance axis."""
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, points[rows].var(axis=0).argmax()], kind="stable")
    ]
    split = 2 ** ((len(rows) - 1).bit_length() - 1)
    return np.append(
        _packing_order(points, rows[:split]), _packing_order(points, rows[split:])
    )


def _meets_threshold(
    threshold: Fraction, overlap: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def _pairwise_row_sums(
    combine,
    left: np.ndarray,
    left_rows: np.ndarray,
    right: np.ndarray,
    right_rows: np.ndarray,
):
    """Sum ``combine(left[i], right[j])`` for each row pair ``(i, j)``, in batches."""
    sums = np.zeros(len(left_rows), np.int64)
    batch_size = _MAX_CELLS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = combine(left[left_rows[batch]], right[right_rows[batch]]).sum(
            axis=1
        )
    return sums
