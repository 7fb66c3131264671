"""Histogram-based classification trees, trained in large batches for hyperparameter searches.

Each pass grows all trees by one level, across all candidates and folds. Random sampling is a deterministic
function of each row's ``key``, so the trees do not depend on how the table is partitioned.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywick.functions.columns import ColumnOrName, double_sql, quoted
from tallywick.models.newton import RowWeights
from tallywick.operators.blocks import Block, Blocks, row_uniforms
from tallywick.operators.quantiles import quantiles

_LEAF = 255
_MAX_SWEEP_NODES = 255
_MAX_HISTOGRAM_CELLS = 3_000_000


@dataclass(frozen=True, eq=False)
class Binning:
    """Candidate split thresholds per feature. Bin ``b`` covers the interval ``(threshold[b - 1], threshold[b]]``."""

    thresholds: Sequence[np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], bins: int = 32) -> Binning:
        """Compute thresholds from exact quantiles, with at most ``bins`` bins per feature."""
        if not 2 <= bins <= _LEAF:
            raise ValueError(f"bins must lie between 2 and {_LEAF}")
        thresholds = []
        for minimum, *interior, maximum in quantiles(
            df, features, [i / bins for i in range(bins + 1)]
        ).T:
            cuts = {value for value in interior if value < maximum}
            # If tied quantiles leave a bin unused, give the minimum its own bin even when it is rare.
            thresholds.append(
                np.array(sorted(cuts | {minimum} if len(cuts) < bins - 1 else cuts))
            )
        return cls(thresholds)

    @property
    def sizes(self) -> list[int]:
        return [len(cuts) + 1 for cuts in self.thresholds]

    def apply(self, x: np.ndarray) -> np.ndarray:
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.thresholds, x.T)], np.uint8
        ).T

    def blocks(
        self, df: DataFrame, features: Sequence[str], **fields: ColumnOrName
    ) -> Blocks:
        """Build training blocks with each feature value replaced by its bin index."""
        bins = {
            name: expr(
                " + ".join(
                    ["0", *(f"int({quoted(name)} > {double_sql(cut)})" for cut in cuts)]
                )
            )
            for name, cuts in zip(features, self.thresholds, strict=True)
        }
        return Blocks(df.withColumns(bins), features, "smallint", **fields)


@dataclass(eq=False)
class Tree:
    """A binary tree stored as parallel arrays with one entry per node. The root is node 0.

    A row moves to node ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``cut``. A leaf is its own
    left child and has a threshold that no bin exceeds, so all rows can take the same number of traversal steps.
    """

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int16))
    cut: np.ndarray = field(default_factory=lambda: np.full(1, _LEAF, np.uint8))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    depth: int = 0

    def split(
        self,
        nodes: Sequence[int],
        level: int,
        features: Sequence[int],
        cuts: Sequence[int],
        values: Sequence[float],
    ) -> np.ndarray:
        """Split the given leaves at ``level`` and return the child indices. ``values`` has two entries per leaf."""
        children = np.arange(
            len(self.left), len(self.left) + len(values), dtype=np.int32
        )
        self.feature[nodes], self.cut[nodes], self.left[nodes] = (
            features,
            cuts,
            children[::2],
        )
        self.feature = np.concatenate([self.feature, np.zeros(len(children), np.int16)])
        self.cut = np.concatenate([self.cut, np.full(len(children), _LEAF, np.uint8)])
        self.left, self.value = np.concatenate([self.left, children]), np.concatenate(
            [self.value, values]
        )
        self.depth = max(self.depth, level + 1)
        return children

    def route(self, bins: np.ndarray, levels: int | None = None) -> np.ndarray:
        """Return the node each row reaches after ``levels`` steps, or its leaf by default."""
        is_column_major = bins.flags.f_contiguous
        if (
            is_column_major
            and levels is None
            and len(self.left) <= min(_MAX_SWEEP_NODES, len(bins) // 32)
        ):
            return self._swept(bins)
        nodes = np.zeros(len(bins), np.intp)
        flat_bins = bins.ravel("A")
        left = self.left.astype(np.intp)
        row_stride, feature_stride = (
            (1, len(bins)) if is_column_major else (bins.shape[1], 1)
        )
        row_offsets = np.arange(len(bins)) * row_stride
        col_offsets = self.feature.astype(np.intp) * feature_stride
        for _ in range(self.depth if levels is None else levels):
            nodes = left.take(nodes) + (
                flat_bins.take(row_offsets + col_offsets.take(nodes))
                > self.cut.take(nodes)
            )
        return nodes

    def _swept(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf by comparing whole columns, which is faster for small trees with many rows."""
        nodes = np.zeros(len(bins), np.uint8)
        for node, (feature, cut, left) in enumerate(
            zip(self.feature.tolist(), self.cut.tolist(), self.left.tolist())
        ):
            if left != node:
                nodes += (nodes == node).view(np.uint8) * (
                    (bins[:, feature] > cut).view(np.uint8) + (left - node)
                )
        return nodes.astype(np.intp)

    def predict(self, bins: np.ndarray, levels: int | None = None) -> np.ndarray:
        return self.value.take(self.route(bins, levels))

    def staged_scores(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the predictions of the tree truncated at each depth, starting from 1."""
        return (
            self.predict(bins, levels) for levels in range(1, max(self.depth, 1) + 1)
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one tree. The ``random`` splitter evaluates one random threshold per feature and node."""

    max_depth: int
    criterion: Literal["gini", "entropy"] = "gini"
    splitter: Literal["best", "random"] = "best"
    features_per_split: int | None = None
    rows: RowWeights | None = None
    seed: int = 0


def bootstrap(rate: float, *seed: int, among: RowWeights | None = None) -> RowWeights:
    """Return Poisson bootstrap weights that sample about ``rate`` times the row count, with replacement."""
    cdf = np.cumsum(
        [
            math.exp(-rate) * rate**count / math.factorial(count)
            for count in range(8 + int(4 * rate))
        ]
    )
    return partial(_sample_poisson_counts, cdf, seed, among)


def _sample_poisson_counts(
    limits: np.ndarray, seed: Sequence[int], among: RowWeights | None, block: Block
) -> np.ndarray:
    uniforms = row_uniforms(block.key, *seed)
    counts = np.zeros(len(block.key), np.min_scalar_type(len(limits)))
    for limit in limits[limits < uniforms.max(initial=0)]:
        counts += uniforms > limit
    counts = counts.astype(np.intp)
    return counts * among(block) if among else counts


@dataclass(frozen=True, eq=False)
class _Frontier:
    """The ``nodes`` awaiting a split at one tree level. ``candidates`` holds one row of feature indices per node."""

    tree: Tree
    settings: TreeSettings
    level: int
    nodes: np.ndarray
    candidates: np.ndarray

    @classmethod
    def draw(
        cls,
        tree: Tree,
        settings: TreeSettings,
        level: int,
        nodes: np.ndarray,
        num_features: int,
    ) -> _Frontier:
        shuffled = (
            np.random.default_rng([settings.seed, level])
            .random((len(nodes), num_features))
            .argsort(axis=1)
        )
        return cls(
            tree,
            settings,
            level,
            nodes,
            np.sort(shuffled[:, : settings.features_per_split], axis=1),
        )

    def histogram(self, block: Block, bins: int) -> np.ndarray:
        """Sum the block's row weights by label, frontier node, candidate feature and bin."""
        weights = (
            self.settings.rows(block) if self.settings.rows else np.ones(len(block.y))
        )
        row_idx = np.flatnonzero(weights)
        x = block.x.take(row_idx, axis=0)
        node_to_slot = np.full(len(self.tree.left), -1)
        node_to_slot[self.nodes] = np.arange(len(self.nodes))
        slots = node_to_slot.take(self.tree.route(x, self.level))
        active_idx = np.flatnonzero(slots >= 0)
        row_idx = row_idx.take(active_idx)
        slots = slots.take(active_idx)
        num_candidates = self.candidates.shape[1]
        row_bins = x.ravel().take(
            active_idx * x.shape[1] + self.candidates.T.take(slots, axis=1)
        )
        cells = (
            (block.y.take(row_idx) * len(self.nodes) + slots) * num_candidates
            + np.arange(num_candidates)[:, None]
        ) * bins + row_bins
        counts = np.bincount(
            cells.ravel(),
            np.tile(weights.take(row_idx), num_candidates),
            2 * self.candidates.size * bins,
        )
        return counts.astype(float, copy=False).reshape(2, *self.candidates.shape, bins)


def fit_trees(
    blocks: Blocks, binning: Binning, settings: Sequence[TreeSettings]
) -> list[Tree]:
    """Fit trees on the output of ``binning.blocks``. A node's value is its weighted fraction of positive labels."""
    num_features = len(binning.sizes)
    bins = max(binning.sizes)
    trees = [Tree() for _ in settings]
    roots = (
        _Frontier.draw(tree, config, 0, np.array([0]), num_features)
        for tree, config in zip(trees, settings)
    )
    queue = deque(enumerate(roots))
    while queue:
        batch, num_cells = {}, 0
        while queue and num_cells < _MAX_HISTOGRAM_CELLS:
            tree_idx, frontier = queue.popleft()
            batch[tree_idx], num_cells = (
                frontier,
                num_cells + frontier.candidates.size * 2 * bins,
            )
        frontiers = list(batch.values())
        results = blocks.reduce(
            partial(_build_histograms, frontiers, bins),
            finish=partial(_split_frontiers, frontiers),
        )
        for (tree_idx, frontier), (tree, children) in zip(batch.items(), results):
            trees[tree_idx] = tree
            if len(children) and frontier.level + 1 < frontier.settings.max_depth:
                queue.append(
                    (
                        tree_idx,
                        _Frontier.draw(
                            tree,
                            frontier.settings,
                            frontier.level + 1,
                            children,
                            num_features,
                        ),
                    )
                )
    return trees


def _build_histograms(
    frontiers: Sequence[_Frontier], bins: int, block: Block
) -> list[np.ndarray]:
    return [frontier.histogram(block, bins) for frontier in frontiers]


def _split_frontiers(
    frontiers: Sequence[_Frontier], histograms: Sequence[np.ndarray]
) -> list[tuple[Tree, np.ndarray]]:
    return [
        (frontier.tree, _split_nodes(frontier, histogram))
        for frontier, histogram in zip(frontiers, histograms)
    ]


def _impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Compute a node's impurity multiplied by its total weight, given its weighted class counts."""
    total = np.maximum(counts[0] + counts[1], 1e-300)
    if criterion == "gini":
        return 2 * counts[0] * counts[1] / total
    return -(counts * np.log(np.where(counts > 0, counts / total, 1.0))).sum(axis=0)


def _split_nodes(frontier: _Frontier, histogram: np.ndarray) -> np.ndarray:
    """Split the frontier nodes using the aggregated histogram and return their impure children."""
    tree = frontier.tree
    settings = frontier.settings
    nodes = frontier.nodes
    # With this few bins, multiplying by a triangular matrix of ones is much faster than a cumulative sum.
    bins = histogram.shape[-1]
    left = (histogram.reshape(-1, bins) @ np.tri(bins).T).reshape(histogram.shape)
    total = left[:, :, 0, -1]
    left_weight = left[0] + left[1]
    tree.value[nodes] = total[1] / np.maximum(total.sum(axis=0), 1e-300)
    is_valid = (left_weight < left_weight[..., -1:]) & total.all(axis=0)[:, None, None]
    if settings.splitter == "random":
        rng = np.random.default_rng([settings.seed, frontier.level, 1])
        uniforms = np.where(
            is_valid & (left_weight > 0), rng.random(is_valid.shape), -1.0
        )
        is_valid = (uniforms >= 0) & (uniforms == uniforms.max(axis=-1, keepdims=True))
    else:
        # Skip empty bins: they duplicate the previous split, and most bins of a deep node are empty.
        is_valid &= histogram[0] + histogram[1] > 0
    slots = np.flatnonzero(is_valid.any(axis=(1, 2)))
    if not slots.size:
        return slots
    split_idx = np.flatnonzero(is_valid)
    cost = np.full(is_valid.shape, np.inf)
    left_counts = left.reshape(2, -1).take(split_idx, axis=1)
    parent_counts = total.take(split_idx // is_valid[0].size, axis=1)
    cost.put(
        split_idx,
        _impurity(left_counts, settings.criterion)
        + _impurity(parent_counts - left_counts, settings.criterion),
    )
    candidate, cut = np.divmod(
        cost.reshape(len(nodes), -1).argmin(axis=1)[slots], cost.shape[-1]
    )
    best_left_counts = left[:, slots, candidate, cut]
    child_counts = np.stack(
        [best_left_counts, total[:, slots] - best_left_counts], axis=-1
    ).reshape(2, -1)
    positive_rates = child_counts[1] / child_counts.sum(axis=0)
    children = tree.split(
        nodes[slots],
        frontier.level,
        frontier.candidates[slots, candidate],
        cut,
        positive_rates,
    )
    return children[child_counts.all(axis=0)]


@dataclass(frozen=True, eq=False)
class BinnedTree:
    """A tree paired with its bin thresholds so that it can score raw features."""

    binning: Binning
    tree: Tree

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self.tree.predict(self.binning.apply(x))
