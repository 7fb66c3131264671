"""Exact inner-product search that scans a block of vectors one dimension at a time (de Vries et al., 2002)."""

from __future__ import annotations

import numpy as np

_DIMENSIONS_PER_STEP = 8
# At or below this bitmap density, gathering the candidate rows is faster than scanning the whole column.
_SPARSE_THRESHOLD = 0.25


class ColumnBlock:
    """Integer vectors in columnar layout, with min/max statistics for each dimension.

    ``cells_read`` counts the values scanned across all searches.
    """

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.extremes = np.array(
            [self.columns.min(axis=1), self.columns.max(axis=1)], dtype=np.int64
        )
        self.cells_read = 0

    def best_in_windows(
        self, query: np.ndarray, eligible: np.ndarray, windows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top ``k`` eligible rows within each inclusive score range in ``windows``.

        Returns the window index, row index and score of each match. Ties are broken by lowest row index.
        """
        rows, scores = self._candidates(query, eligible, windows.tolist(), k)
        order = np.argsort(-scores, kind="stable")
        rows = rows[order]
        scores = scores[order].astype(np.int64)
        in_window = (windows[:, :1] <= scores) & (scores <= windows[:, 1:])
        window_indices, match_indices = np.nonzero(
            in_window & (in_window.cumsum(axis=1) <= k)
        )
        return window_indices, rows[match_indices], scores[match_indices]

    def _candidates(
        self, query: np.ndarray, bitmap: np.ndarray, windows: list[list[int]], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that remain after pruning, with their exact scores.

        Dimensions are scanned in descending order of absolute query weight, so that the bounds on the remaining
        contribution tighten as quickly as possible.
        """
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        contributions = np.sort(query[order] * self.extremes[:, order], axis=0)
        remaining_bounds = (
            contributions.sum(axis=1, keepdims=True) - contributions.cumsum(axis=1)
        ).T.tolist()
        rows = None
        partial_scores = np.zeros(len(bitmap), self.columns.dtype)
        for start in range(0, len(order), _DIMENSIONS_PER_STEP):
            if np.count_nonzero(bitmap) <= _SPARSE_THRESHOLD * len(bitmap):
                rows = np.flatnonzero(bitmap) if rows is None else rows[bitmap]
                partial_scores = partial_scores[bitmap]
                bitmap = bitmap[bitmap]
                if not len(rows):
                    break
            dims = order[start : start + _DIMENSIONS_PER_STEP]
            for dim in dims:
                column = self.columns[dim]
                partial_scores += query[dim] * (
                    column if rows is None else column.take(rows)
                )
            self.cells_read += len(dims) * len(partial_scores)
            bitmap = _prune_candidates(
                partial_scores,
                bitmap,
                *remaining_bounds[start + len(dims) - 1],
                windows,
                k,
            )
        return (
            np.flatnonzero(bitmap) if rows is None else rows[bitmap]
        ), partial_scores[bitmap]


def _prune_candidates(
    scores: np.ndarray,
    bitmap: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: list[list[int]],
    k: int,
) -> np.ndarray:
    """Filter ``bitmap`` to the rows that can still reach the top ``k`` of any window.

    ``min_remaining`` and ``max_remaining`` bound what the unscanned dimensions can add to the partial ``scores``.
    """
    min_score = int(scores.min())
    max_score = int(scores.max())
    is_candidate = np.zeros(len(bitmap), dtype=bool)
    for lower, upper in windows:
        if max(lower - min_remaining, min_score) <= min(
            upper - max_remaining, max_score
        ):
            in_window_scores = scores[
                bitmap
                & (scores >= lower - min_remaining)
                & (scores <= upper - max_remaining)
            ]
            # With k rows guaranteed to end in the window, raise its lower bound to the k-th best worst-case score.
            if len(in_window_scores) >= k:
                lower = int(np.partition(in_window_scores, -k)[-k]) + min_remaining
        if lower - max_remaining <= min_score and max_score <= upper - min_remaining:
            return bitmap
        is_candidate |= (scores >= lower - max_remaining) & (
            scores <= upper - min_remaining
        )
    return bitmap & is_candidate
