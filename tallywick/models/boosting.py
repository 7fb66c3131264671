"""Gradient-boosted trees with log loss, regularised leaf values and row sampling.

Splits and leaf values use gradients and Hessians (Chen and Guestrin, 2016); gradient-based one-side sampling (GOSS)
follows Ke et al. (2017). Boosting is sequential, so the number of passes matters as much as their cost. When splits
consider few enough features to need no more histograms than there are features, a pass aggregates joint histograms
of the features that any path through the next levels could split on. This builds two or three levels at once. All
other trees are grown by ``leafwise``. Both strategies produce the same trees.

The binned features are written once. Row margins are stored in a checkpointed column that is updated incrementally
with the newest trees, so their cost is linear in the number of trees. For trees that need multiple passes, the
derivatives are computed once and cached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial
from itertools import product
from string import ascii_lowercase

import numpy as np

from tallywick.models.bundling import BundledBinning, BundleLayout
from tallywick.models.leafwise import Cells, LeafGrower, cell_sums
from tallywick.models.newton import RowWeights
from tallywick.models.trees import Binning, Tree
from tallywick.operators.blocks import Block, Blocks, row_uniforms

# Derivatives are rounded to multiples of this step, so sums over billions of rows are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-20

# Checkpoint the margins after this many new trees. Until then, each pass recomputes those trees' predictions.
_MAX_REPLAYED_TREES = 8
_GRADIENT_BINS = 4_096

PredictFn = Callable[[Tree, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A leaf's value is ``-rate * sign(G) * max(|G| - l1, 0) / (H + l2)``.

    Each tree trains on a random sample of about ``row_share`` of the ``rows``. ``top_share`` also includes that
    fraction of rows with the largest gradients; the random sample is then drawn from the rest and upweighted to
    represent them. With ``max_leaves``, a tree repeatedly splits its highest-gain leaf until it reaches the limit;
    ``max_depth`` may then be ``None``. ``levels_per_pass`` is an upper bound and does not affect the fitted trees.
    """

    stages: int = 100
    rate: float = 0.1
    max_depth: int | None = 6
    max_leaves: int | None = None
    l1: float = 0.0
    l2: float = 0.0
    min_hessian: float = 1.0
    features_per_split: int | None = None
    row_share: float = 1.0
    top_share: float = 0.0
    rows: RowWeights | None = None
    seed: int = 42
    levels_per_pass: int = 2

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        """Compute leaf values. Here and in ``gains``, the last axis holds the gradient and Hessian sums."""
        return (
            -self.rate
            * self._pull(sums)
            / np.maximum(sums[..., 1] + self.l2, _QUANTIZATION_STEP)
        )

    def gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each split's gain, or 0 if the gain is negligible or either child's Hessian sum is too small."""
        gains = self._score(left) + self._score(right) - self._score(left + right)
        meets_min_hessian = np.minimum(left[..., 1], right[..., 1]) >= max(
            self.min_hessian, _QUANTIZATION_STEP
        )
        return np.where(meets_min_hessian & (gains > _QUANTIZATION_STEP), gains, 0.0)

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        return np.sign(sums[..., 0]) * np.maximum(np.abs(sums[..., 0]) - self.l1, 0)

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return self._pull(sums) ** 2 / np.maximum(
            sums[..., 1] + self.l2, _QUANTIZATION_STEP
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


@dataclass(eq=False)
class BoostedTrees:
    binning: Binning | BundledBinning
    start: float
    trees: list[Tree] = field(default_factory=list)

    def staged_scores(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the predicted probabilities after each boosting iteration."""
        margin = self.start
        for tree in self.trees:
            margin = margin + tree.predict(bins)
            yield _sigmoid(margin)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(bins) for tree in self.trees), np.full(len(bins), self.start)
        )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(self.binning.apply(x)))


def fit_boosted_trees(
    blocks: Blocks, binning: Binning | BundledBinning, configs: Sequence[BoostingParams]
) -> list[BoostedTrees]:
    """Fit one model per config in shared passes over ``binning.blocks`` rows with ``key`` and ``y`` fields."""

    def count_labels(block: Block) -> np.ndarray:
        return np.array(
            [
                np.bincount(block.y, config.rows(block) if config.rows else None, 2)
                for config in configs
            ]
        )

    label_counts = np.maximum(blocks.reduce(count_labels), 0.5)
    models = [
        BoostedTrees(binning, float(np.log(positive / negative)))
        for negative, positive in label_counts
    ]
    is_bundled = isinstance(binning, BundledBinning)
    layout = binning.layout if is_bundled else BundleLayout.plain(binning.sizes)
    predict = layout.predict if is_bundled else Tree.predict
    use_joint = [
        not is_bundled and _should_use_joint_histograms(config, len(binning.sizes))
        for config in configs
    ]
    cells = None if all(use_joint) else Cells.of(blocks, layout)
    with blocks.derived(cells.placed) if cells else nullcontext(blocks) as data:
        margins = (
            _CellMargins(data, predict, models, configs, cells)
            if cells
            else _RowMargins(data, predict, models)
        )
        for iteration in range(max(config.stages for config in configs)):
            active_configs = {
                index: config
                for index, config in enumerate(configs)
                if iteration < config.stages
            }
            growers = [
                (
                    _TreeGrower(stage, binning.sizes)
                    if use_joint[index]
                    else LeafGrower(stage, layout, cells)
                )
                for index, stage in zip(
                    active_configs, margins.stages(active_configs, iteration)
                )
            ]
            _grow_trees(data, growers)
            for index, grower in zip(active_configs, growers):
                models[index].trees.append(grower.tree)
    return models


def _grow_trees(blocks: Blocks, growers: Sequence[_TreeGrower | LeafGrower]) -> None:
    if all(grower.takes_one_pass for grower in growers):
        _grow_in_shared_passes(
            blocks, growers, [grower.stage.derivatives for grower in growers]
        )
    else:
        with blocks.derived(
            partial(_with_derivatives, [grower.stage for grower in growers])
        ) as cached:
            _grow_in_shared_passes(
                cached,
                growers,
                [partial(_cached_derivatives, i) for i in range(len(growers))],
            )


def _grow_in_shared_passes(
    blocks: Blocks,
    growers: Sequence[_TreeGrower | LeafGrower],
    derivative_fns: Sequence[Callable],
) -> None:
    while unfinished := [
        (grower, fn) for grower, fn in zip(growers, derivative_fns) if grower.open
    ]:
        kernels = [(grower.kernel(), fn) for grower, fn in unfinished]
        totals = blocks.reduce(
            lambda block, kernels=kernels: [
                kernel(block, *fn(block)) for kernel, fn in kernels
            ]
        )
        for (grower, _), total in zip(unfinished, totals):
            grower.advance(total)


def _with_derivatives(stages: Sequence[BoostingStage], block: Block) -> Block:
    """Return a block with the bins and each stage's ``BoostingStage.derivatives`` output, downcast where lossless."""
    block = Block(**{**vars(block), "x": np.asfortranarray(block.x)})
    result = Block(x=block.x, seen=[], derivatives=[])
    for sampled_rows, derivatives in (stage.derivatives(block) for stage in stages):
        downcast = derivatives.astype(np.float32)
        result.seen.append(sampled_rows.astype(np.min_scalar_type(len(block.x))))
        result.derivatives.append(
            downcast if np.array_equal(downcast, derivatives) else derivatives
        )
    return result


def _cached_derivatives(index: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.seen[index].astype(np.intp), block.derivatives[index]


def _should_use_joint_histograms(config: BoostingParams, n_features: int) -> bool:
    if config.max_leaves or config.max_depth is None or config.levels_per_pass == 1:
        return False
    levels = min(config.levels_per_pass, n_features)
    return (
        min(
            math.comb(n_features, levels),
            (2 * (config.features_per_split or n_features)) ** levels,
        )
        <= n_features
    )


class _RowMargins:
    """Per-row margins, checkpointed in a block field that covers the first ``saved`` trees."""

    def __init__(
        self, blocks: Blocks, predict: PredictFn, models: Sequence[BoostedTrees]
    ):
        self.blocks = blocks
        self.predict = predict
        self.models = models
        self.saved = 0

    def stages(
        self, configs: Mapping[int, BoostingParams], iteration: int
    ) -> Sequence[BoostingStage]:
        if iteration - self.saved == _MAX_REPLAYED_TREES:
            new_trees = [model.trees[self.saved :] for model in self.models]
            self.blocks.accumulate(
                "margins",
                partial(_sum_tree_predictions, self.predict, new_trees),
                restart=not self.saved,
            )
            self.saved = iteration
        return with_cutoffs(
            self.blocks,
            [
                BoostingStage(config, iteration, self._current(i))
                for i, config in configs.items()
            ],
        )

    def _current(self, index: int) -> Callable[[Block], np.ndarray]:
        predict = self.predict
        n_saved = self.saved
        model = self.models[index]
        base_margin = model.start
        new_trees = model.trees[n_saved:]

        def compute_margins(block: Block) -> np.ndarray:
            return (
                base_margin
                + (block.margins[:, index] if n_saved else 0.0)
                + _sum_tree_predictions(predict, [new_trees], block.x)[:, 0]
            )

        return compute_margins


class _CellMargins:
    """Per-cell margins, shared by all rows with identical bins.

    With few cells, the margins need no block field and the GOSS cutoffs need no extra pass.
    """

    def __init__(
        self,
        blocks: Blocks,
        predict: PredictFn,
        models: Sequence[BoostedTrees],
        configs: Sequence[BoostingParams],
        cells: Cells,
    ):
        def count_labels_by_cell(block: Block) -> dict[int, np.ndarray]:
            weights = {
                i: config.rows(block) if config.rows else 1
                for i, config in enumerate(configs)
                if config.top_share
            }
            labels = np.array([1 - block.y, block.y])
            return {
                i: cell_sums(n_cells, block.cell, row_weights * labels)
                for i, row_weights in weights.items()
            }

        self.predict = predict
        self.models = models
        self.bins = cells.bins()
        n_cells = len(cells.positions)
        self.values = [np.full(len(self.bins), model.start) for model in models]
        self.rows = blocks.reduce(count_labels_by_cell)

    def stages(
        self, configs: Mapping[int, BoostingParams], iteration: int
    ) -> Iterator[BoostingStage]:
        for index, config in configs.items():
            if iteration:
                self.values[index] = self.values[index] + self.predict(
                    self.models[index].trees[-1], self.bins
                )
            stage = BoostingStage(
                config, iteration, partial(_lookup_by_cell, self.values[index])
            )
            if config.top_share:
                bins = _gradient_bins(
                    _sigmoid(self.values[index]), np.array([[0], [1]])
                )
                stage = stage.with_cutoff(
                    np.bincount(bins.ravel(), self.rows[index].ravel())
                )
            yield stage


def _sum_tree_predictions(
    predict: PredictFn, ensembles: Sequence[Sequence[Tree]], x: np.ndarray
) -> np.ndarray:
    x = np.asfortranarray(x)
    return np.column_stack(
        [
            sum((predict(tree, x) for tree in trees), np.zeros(len(x)))
            for trees in ensembles
        ]
    )


def _lookup_by_cell(values: np.ndarray, block: Block) -> np.ndarray:
    return values.take(block.cell)


def _gradient_bins(probability: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (np.abs(probability - y) * _GRADIENT_BINS).astype(np.intp)


@dataclass(frozen=True)
class BoostingStage:
    """Row sampling and derivatives for one tree.

    Rows whose hardness (binned gradient magnitude) is at least ``cutoff`` are always sampled.
    """

    settings: BoostingParams
    number: int
    margins: Callable[[Block], np.ndarray]
    cutoff: float = np.inf

    def derivatives(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled row indices and their weighted gradients and Hessians."""
        probability = _sigmoid(self.margins(block))
        config = self.settings
        sample_rate = config.row_share / (1 - config.top_share)
        weights = (
            row_uniforms(block.key, config.seed, self.number) < sample_rate
        ).astype(float)
        if config.top_share:
            weights = np.where(
                self._hardness(block, probability) >= self.cutoff,
                1.0,
                weights / sample_rate,
            )
        if config.rows:
            weights *= config.rows(block)
        sampled_rows = np.flatnonzero(weights != 0)
        weighted = (
            np.array([probability - block.y, probability * (1 - probability)]) * weights
        ).take(sampled_rows, axis=1)
        return sampled_rows, np.rint(weighted / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

    def candidates(self, node: int, n_features: int) -> tuple[int, ...]:
        """Return a node's candidate features. The root is 1, and node ``i`` has children ``2i`` and ``2i + 1``."""
        if not self.settings.features_per_split:
            return tuple(range(n_features))
        rng = np.random.Generator(
            np.random.PCG64([self.settings.seed, self.number]).advance(
                node * n_features % 2**128
            )
        )
        return tuple(
            sorted(
                rng.random(n_features)
                .argsort()[: self.settings.features_per_split]
                .tolist()
            )
        )

    def hardness_counts(self, block: Block) -> np.ndarray:
        bins = _gradient_bins(_sigmoid(self.margins(block)), block.y)
        return np.bincount(
            bins,
            self.settings.rows(block) if self.settings.rows else None,
            _GRADIENT_BINS + 2,
        )

    def with_cutoff(self, gradient_histogram: np.ndarray) -> BoostingStage:
        """Return a copy whose cutoff selects the ``top_share`` of rows with the largest gradients."""
        cumulative = np.append(0, gradient_histogram.cumsum())
        cutoff = np.interp(
            (1 - self.settings.top_share) * cumulative[-1],
            cumulative,
            np.arange(len(cumulative)),
        )
        return replace(self, cutoff=float(cutoff))

    def _hardness(self, block: Block, probability: np.ndarray) -> np.ndarray:
        """Return the binned gradient magnitude, with uniform jitter to break the frequent ties."""
        jitter = row_uniforms(block.key, self.settings.seed, self.number, 1)
        return _gradient_bins(probability, block.y) + jitter


def with_cutoffs(
    blocks: Blocks, stages: Sequence[BoostingStage]
) -> Sequence[BoostingStage]:
    """Return the stages with their GOSS cutoffs, computed from gradient histograms in a single pass."""
    if not any(stage.settings.top_share for stage in stages):
        return stages
    histograms = blocks.reduce(
        lambda block: [stage.hardness_counts(block) for stage in stages]
    )
    return [stage.with_cutoff(counts) for stage, counts in zip(stages, histograms)]


@lru_cache(maxsize=64)
def _maximal_feature_sets(
    paths: frozenset[tuple[tuple[int, ...], ...]],
) -> list[tuple[int, ...]]:
    """Return the maximal feature sets that a single path can split on. Each path lists its candidates per level."""
    sets = {frozenset(choice) for path in paths for choice in product(*path)}
    return sorted(
        tuple(sorted(features))
        for features in sets
        if not any(features < other for other in sets)
    )


@dataclass(frozen=True)
class _JointHistograms:
    """A node's histograms by feature set, with one axis per feature and a last axis for gradient and Hessian sums."""

    histograms: Mapping[tuple[int, ...], np.ndarray]

    def of(self, features: tuple[int, ...]) -> np.ndarray:
        """Return the concatenated marginal histograms of ``features``."""
        plan = _plan_marginalization(tuple(self.histograms), features)
        return np.concatenate(
            [
                np.einsum(subscripts, self.histograms[source])
                for source, subscripts in plan
            ]
        )

    def where(self, feature: int, bin_range: slice) -> _JointHistograms:
        """Return the histograms that include ``feature``, zeroing its bins outside ``bin_range``."""
        filtered = {}
        for features, histogram in self.histograms.items():
            if feature in features:
                indexer = (*[slice(None)] * features.index(feature), bin_range)
                filtered[features] = np.zeros_like(histogram)
                filtered[features][indexer] = histogram[indexer]
        return _JointHistograms(filtered)


@lru_cache(maxsize=4_096)
def _plan_marginalization(
    sets: tuple[tuple[int, ...], ...], features: tuple[int, ...]
) -> list[tuple[tuple[int, ...], str]]:
    """For each feature, return a set containing it and the ``einsum`` subscripts that sum out the other features."""
    sources = [
        next(feature_set for feature_set in sets if feature in feature_set)
        for feature in features
    ]
    return [
        (
            source,
            f"{ascii_lowercase[: len(source)]}z->{ascii_lowercase[source.index(feature)]}z",
        )
        for feature, source in zip(features, sources)
    ]


class _TreeGrower:
    """Grows one tree from joint histograms. ``open`` lists the frontier nodes for the next pass.

    Nodes use heap numbering (the root is 1 and node ``i`` has children ``2i`` and ``2i + 1``), so a node's candidate
    features are known before it is created. ``places`` maps each node number to its index in the tree.
    """

    def __init__(self, stage: BoostingStage, sizes: Sequence[int]):
        self.stage = stage
        self.settings = stage.settings
        self.sizes = sizes
        self.tree = Tree()
        self.places = {1: 0}
        self.open = [1]
        self.level = 0
        self.takes_one_pass = self.settings.max_depth <= self.settings.levels_per_pass
        self.candidates = [
            stage.candidates(node, len(sizes))
            for node in range(1 << self.settings.max_depth)
        ]

    @property
    def _levels(self) -> int:
        return min(self.settings.levels_per_pass, self.settings.max_depth - self.level)

    def _sets(self) -> list[tuple[int, ...]]:
        depth = self._levels - 1
        ends = [(node << depth) + i for node in self.open for i in range(1 << depth)]
        return _maximal_feature_sets(
            frozenset(
                tuple(self.candidates[end >> shift] for shift in range(depth + 1))
                for end in ends
            )
        )

    def kernel(self) -> Callable[[Block, np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes the open nodes' concatenated joint histograms, one row per derivative."""
        tree = self.tree
        level = self.level
        sizes = self.sizes
        feature_sets = self._sets()
        n_open = len(self.open)
        slots = np.full(len(tree.left), -1)
        slots[[self.places[node] for node in self.open]] = np.arange(n_open)

        def compute_histograms(
            block: Block, sampled_rows: np.ndarray, derivatives: np.ndarray
        ) -> np.ndarray:
            x = block.x.take(sampled_rows, axis=0)
            slot = slots.take(tree.route(x, level))
            active_rows = np.flatnonzero(slot >= 0)
            slot, derivatives = slot.take(active_rows), derivatives.take(
                active_rows, axis=1
            )
            columns = x.take(active_rows, axis=0).T.astype(np.intp, order="C")
            histograms = ([], [])
            node_bin_indices = [
                slot * size + column for size, column in zip(sizes, columns)
            ]
            for first, *others in feature_sets:
                cell_index = node_bin_indices[first]
                n_cells = n_open * sizes[first]
                for feature in others:
                    cell_index = cell_index * sizes[feature] + columns[feature]
                    n_cells = n_cells * sizes[feature]
                for histogram, derivative in zip(histograms, derivatives):
                    histogram.append(np.bincount(cell_index, derivative, n_cells))
            return np.concatenate(
                [*histograms[0], *histograms[1]], dtype=float
            ).reshape(2, -1)

        return compute_histograms

    def advance(self, total: np.ndarray) -> None:
        """Build the next levels from the aggregated output of ``kernel``."""
        histograms = {}
        offset = 0
        nodes = self.open
        levels = self._levels
        for features in self._sets():
            shape = (len(nodes), *(self.sizes[feature] for feature in features))
            end = offset + int(np.prod(shape))
            histograms[features], offset = (
                total[:, offset:end].T.reshape(*shape, 2),
                end,
            )
        self.open, self.level = [], self.level + levels
        for slot, node in enumerate(nodes):
            self._grow(
                node,
                _JointHistograms(
                    {features: hist[slot] for features, hist in histograms.items()}
                ),
                levels,
            )

    def _grow(self, node: int, histograms: _JointHistograms, levels: int) -> None:
        """Split ``node`` if the gain is positive, then recurse through the ``levels`` its histograms cover."""
        features = self.candidates[node]
        sizes = [self.sizes[feature] for feature in features]
        cumulative = histograms.of(features).cumsum(axis=0)
        bin_to_feature = np.repeat(np.arange(len(features)), sizes)
        total = cumulative[sizes[0] - 1]
        left = cumulative - bin_to_feature[:, None] * total
        right = total - left
        self.tree.value[self.places[node]] = self.settings.leaf_value(total)

        gains = self.settings.gains(left, right)
        best = gains.argmax()
        if not gains[best]:
            return
        feature = features[bin_to_feature[best]]
        split_bin = best - sum(sizes[: bin_to_feature[best]])
        values = self.settings.leaf_value(np.array([left[best], right[best]]))
        children = self.tree.split(
            [self.places[node]], node.bit_length() - 1, [feature], [split_bin], values
        )
        self.places[2 * node], self.places[2 * node + 1] = children

        branches = (2 * node, left[best], slice(split_bin + 1)), (
            2 * node + 1,
            right[best],
            slice(split_bin + 1, None),
        )
        for child, sums, bin_range in branches:
            if (
                node.bit_length() == self.settings.max_depth
                or sums[1] < 2 * self.settings.min_hessian
            ):
                continue
            if levels > 1:
                self._grow(child, histograms.where(feature, bin_range), levels - 1)
            else:
                self.open.append(child)
