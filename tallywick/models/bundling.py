"""Exclusive feature bundling: mutually exclusive binary features share one binned column (Ke et al., 2017).

A pass over hundreds of dummy features then costs the same as one over their few source columns, and each dummy takes
one histogram bin.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tallywick.functions.columns import ColumnOrName
from tallywick.models.trees import Binning, Tree
from tallywick.operators.blocks import Block, Blocks, matrix_column, aggregate_blocks

# Feature and bin indices must fit in 16 bits.
MAX_DUMMIES = 30_000


@dataclass(frozen=True, eq=False)
class BundleLayout:
    """Maps each feature to a column and bin range within a block.

    Bin ``b`` of a feature is stored as ``offset + b`` in its ``column``. Any value outside that range means bin 0.
    """

    column: np.ndarray
    offset: np.ndarray
    sizes: np.ndarray

    @classmethod
    def plain(cls, sizes: Sequence[int]) -> BundleLayout:
        return cls(
            np.arange(len(sizes)), np.zeros(len(sizes), int), np.array(sizes, int)
        )

    @property
    def column_sizes(self) -> np.ndarray:
        sizes = np.zeros(self.column.max() + 1, int)
        np.maximum.at(sizes, self.column, self.offset + self.sizes)
        return sizes

    def exceeds(
        self, x: np.ndarray, rows: np.ndarray, feature: int, split_bin: int
    ) -> np.ndarray:
        """Return a mask of the ``rows`` whose bin for ``feature`` is above ``split_bin``."""
        values = x[:, self.column[feature]].take(rows)
        offset = int(self.offset[feature])
        return (values > offset + int(split_bin)) & (
            values < offset + int(self.sizes[feature])
        )

    def predict(self, tree: Tree, x: np.ndarray) -> np.ndarray:
        predictions = np.empty(len(x))
        stack = [(0, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            if tree.left[node] == node:
                predictions[rows] = tree.value[node]
            else:
                is_right = self.exceeds(x, rows, tree.feature[node], tree.cut[node])
                stack += [
                    (tree.left[node], rows[~is_right]),
                    (tree.left[node] + 1, rows[is_right]),
                ]
        return predictions


@dataclass(frozen=True, eq=False)
class BundledBinning:
    """Binning for numeric features (``numbers``) followed by sparse binary features.

    Each sparse input column holds the index of one active dummy, or -1. Bundling only applies to training rows.
    Trees split on the original features, so any combination of dummies is valid at scoring time.
    """

    numbers: Binning
    layout: BundleLayout

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numbers: Sequence[str],
        sparse_cols: Sequence[str],
        n_dummies: int,
        bins: int,
    ) -> BundledBinning:
        """Find co-occurring dummies in one pass, then bundle them greedily in descending order of conflict count."""
        if n_dummies > MAX_DUMMIES:
            raise ValueError(f"more than {MAX_DUMMIES} dummies")

        def find_conflicts(block: Block) -> np.ndarray:
            indices = np.sort(block.x.astype(np.int64), axis=1).T
            indices = indices[indices.max(axis=1) >= 0]
            block_pairs = [
                (a * n_dummies + b)[(a >= 0) & (a < b)]
                for a, b in combinations(indices, 2)
            ]
            return np.unique(np.concatenate([np.zeros(0, np.int64), *block_pairs]))

        conflicts = [set() for _ in range(n_dummies)]
        pairs = (
            aggregate_blocks(df, sparse_cols, find_conflicts, np.union1d)
            if n_dummies
            else None
        )
        for a, b in (
            divmod(pair, n_dummies)
            for pair in ([] if pairs is None else pairs.tolist())
        ):
            conflicts[a].add(b)
            conflicts[b].add(a)
        bundle = np.full(n_dummies, -1)
        offset = np.zeros(n_dummies, int)
        bundle_sizes = np.zeros(n_dummies, int)
        for dummy in sorted(range(n_dummies), key=lambda dummy: -len(conflicts[dummy])):
            conflicting_bundles = set(bundle[list(conflicts[dummy])].tolist())
            bundle[dummy] = next(
                candidate
                for candidate in range(n_dummies)
                if candidate not in conflicting_bundles
            )
            offset[dummy], bundle_sizes[bundle[dummy]] = (
                bundle_sizes[bundle[dummy]],
                bundle_sizes[bundle[dummy]] + 1,
            )

        binning = Binning.fit(df, numbers, bins)
        dense = BundleLayout.plain(binning.sizes)
        parts = (
            (dense.column, len(numbers) + bundle),
            (dense.offset, offset),
            (dense.sizes, np.full(n_dummies, 2)),
        )
        return cls(binning, BundleLayout(*map(np.concatenate, parts)))

    @property
    def sizes(self) -> list[int]:
        return self.layout.sizes.tolist()

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Return the unbundled bin indices, one column per feature."""
        return self._laid_out(x, BundleLayout.plain(self.sizes), np.uint8)

    def blocks(
        self, df: DataFrame, features: Sequence[str], **fields: ColumnOrName
    ) -> Blocks:
        """Build training blocks with one column per numeric feature and one per bundle."""
        bundled = matrix_column(
            lambda x: self._laid_out(x, self.layout, np.int16), features, vector=True
        )
        return Blocks(df, bundled, "smallint", **fields)

    def _laid_out(self, x: np.ndarray, layout: BundleLayout, dtype: type) -> np.ndarray:
        n_dense = len(self.numbers.thresholds)
        bins = np.zeros((len(x), layout.column.max() + 1), dtype, order="F")
        if n_dense:
            bins[:, :n_dense] = self.numbers.apply(x[:, :n_dense])
        rows, cols = np.nonzero(x[:, n_dense:] >= 0)
        features = n_dense + x[rows, n_dense + cols].astype(np.intp)
        bins[rows, layout.column[features]] = layout.offset[features] + 1
        return bins
