"""Sufficient statistics (means and cross-products) for least squares, its cross-validation and PCA."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallywick.functions.columns import ColumnOrName
from tallywick.operators.blocks import Block, Features, add, aggregate_blocks
from tallywick.operators.bounded import TooManyRowsError
from tallywick.operators.scaling import safe_divisor

_MAX_GROUPS = 100_000


@dataclass(frozen=True)
class Moments:
    """Row count, column means and ``scatter`` matrix (summed products of deviations from the means)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_features: int) -> Moments:
        return cls(0, np.zeros(n_features), np.zeros((n_features, n_features)))

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        if not len(x):
            return cls.empty(x.shape[1])
        # Shift by the first row so that constant columns have exactly zero scatter.
        shifted = x - x[0]
        mean = shifted.mean(axis=0)
        centred = shifted - mean
        return cls(len(x), x[0] + mean, centred.T @ centred)

    @classmethod
    def of_sparse(cls, indices: np.ndarray, n_dummies: int, x: np.ndarray) -> Moments:
        """Compute the moments of ``n_dummies`` one-hot columns followed by the dense columns ``x``.

        ``indices`` holds the active one-hot column indices for each row; entries of -1 are ignored.
        """
        dense = cls.of(x)
        codes = indices.T.astype(np.intp) + 1
        size = n_dummies + 1
        gram = np.bincount(
            (codes[:, None] * size + codes).ravel(), minlength=size**2
        ).reshape(size, size)[1:, 1:]
        counts = gram.diagonal()
        cross = np.array(
            [
                sum(np.bincount(code, column, size) for code in codes)[1:]
                for column in (x - dense.mean).T
            ]
        )
        scatter = np.block(
            [
                [gram - np.outer(counts, counts) / len(x), cross.T],
                [cross, dense.scatter],
            ]
        )
        return cls(len(x), np.append(counts / len(x), dense.mean), scatter)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance."""
        return self.scatter / max(self.count, 1)

    @property
    def divisor(self) -> np.ndarray:
        """The standardisation divisor for each column: its population standard deviation, or 1 if it is constant."""
        return safe_divisor(np.sqrt(np.diag(self.covariance)))

    def select(self, indices: Iterable[int]) -> Moments:
        selected = list(indices)
        return Moments(
            self.count, self.mean[selected], self.scatter[np.ix_(selected, selected)]
        )


def compute_moments(
    df: DataFrame, features: Features, n_features: int | None = None
) -> Moments:
    """Compute the moments of the named columns, or of an array column of length ``n_features``, in one pass."""
    return aggregate_blocks(
        df, features, lambda block: Moments.of(block.x)
    ) or Moments.empty(n_features or len(features))


def compute_moments_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group: ColumnOrName,
    sparse: Sequence[str] = (),
    n_dummies: int = 0,
) -> dict[object, Moments]:
    """Compute moments per non-null, low-cardinality group (e.g. fold) in one pass. Missing groups have empty moments.

    The ``sparse`` columns hold indices into ``n_dummies`` one-hot columns, which precede ``columns`` in the result.
    """

    def to_moments(x: np.ndarray) -> Moments:
        return (
            Moments.of_sparse(x[:, : len(sparse)], n_dummies, x[:, len(sparse) :])
            if sparse
            else Moments.of(x)
        )

    def compute_block_moments(block: Block) -> dict[object, Moments]:
        indices_by_group = pd.Series(block.group).groupby(block.group).indices
        return {
            key: to_moments(block.x[row_indices])
            for key, row_indices in indices_by_group.items()
        }

    def merge(left: dict, right: dict) -> dict:
        merged = add(left, right)
        if len(merged) > _MAX_GROUPS:
            raise TooManyRowsError(f"more than {_MAX_GROUPS} groups of moments")
        return merged

    moments_by_group = aggregate_blocks(
        df, [*sparse, *columns], compute_block_moments, merge, group=group
    )
    return defaultdict(
        lambda: Moments.empty(n_dummies + len(columns)), moments_by_group or {}
    )


def leave_one_out_moments(folds: Sequence[Moments]) -> list[Moments]:
    """Return, for each fold, the combined moments of all other folds.

    Uses prefix and suffix sums to avoid the precision loss of subtracting from a total.
    """
    if not folds:
        return []
    empty = Moments.empty(len(folds[0].mean))
    prefix_sums = list(accumulate(folds[:-1], initial=empty))
    suffix_sums = list(accumulate(reversed(folds[1:]), initial=empty))
    return [left + right for left, right in zip(prefix_sums, reversed(suffix_sums))]
