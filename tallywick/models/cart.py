"""Exact Gini (CART) subtree training for data that fits in one task, and an array-backed tree representation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywick.operators.blocks import row_uniforms

LEAF = -1
NODE_SCHEMA = (
    "tree int, node bigint, feature int, threshold double, left_node bigint, right_node bigint, "
    "negatives bigint, positives bigint"
)
# A leaf's vote is its positive rate times this scale, rounded to an integer so that sums are order-independent.
VOTE_SCALE = 1 << 48

_COUNT_BITS = 32
_STEPS_BETWEEN_CHECKS = 4


@dataclass(frozen=True, eq=False)
class ArrayTree:
    """A decision tree with one array entry per node. A row goes ``left`` if its ``feature`` is at most ``threshold``.

    The root is at index 0, leaves have ``feature == LEAF``, and ``counts`` has one row per label.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> ArrayTree:
        """Build a tree from ``NODE_SCHEMA`` rows sorted by node ID. Nodes whose children are missing become leaves."""
        node_ids = nodes["node"].to_numpy()
        feature, threshold, left, right = (
            nodes[name].fill_null(LEAF).to_numpy()
            for name in ("feature", "threshold", "left_node", "right_node")
        )
        counts = np.array(
            [nodes["negatives"].to_numpy(), nodes["positives"].to_numpy()]
        )
        feature = np.where(np.isin(left, node_ids), feature, LEAF)
        return cls(
            feature,
            threshold,
            *node_ids.searchsorted([left, right]).astype(np.int32),
            counts,
        )

    def to_nodes(self, tree: int, numbers: np.ndarray) -> pa.Table:
        """Convert the tree to ``NODE_SCHEMA`` rows, using ``numbers`` as the node IDs."""
        is_leaf = self.feature == LEAF
        return pa.table(
            {
                "tree": np.full(len(numbers), tree, np.int32),
                "node": numbers,
                "feature": pa.array(self.feature, pa.int32(), mask=is_leaf),
                "threshold": pa.array(self.threshold, mask=is_leaf),
                "left_node": pa.array(numbers[self.left], mask=is_leaf),
                "right_node": pa.array(numbers[self.right], mask=is_leaf),
                "negatives": self.counts[0],
                "positives": self.counts[1],
            }
        )

    def route(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        is_leaf, flat = self.feature == LEAF, x.ravel("A")
        row_stride, col_stride = (
            (1, len(x)) if x.flags.f_contiguous else (x.shape[1], 1)
        )
        # Leaves point to themselves, so finished rows do not need to be filtered out after every step.
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.right, self.left]
        ).T.ravel()
        offsets = np.where(is_leaf, 0, self.feature).astype(np.intp) * col_stride
        leaves = np.zeros(len(x), np.intp)
        rows, node = np.arange(len(x)), leaves
        while len(active := np.flatnonzero(~is_leaf.take(node))):
            rows, node = rows.take(active), node.take(active)
            starts = rows * row_stride
            for _ in range(_STEPS_BETWEEN_CHECKS):
                node = children.take(
                    2 * node
                    + (
                        flat.take(starts + offsets.take(node))
                        <= self.threshold.take(node)
                    )
                )
            leaves[rows] = node
        return leaves

    def partition(
        self, x: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty leaf with its subset of ``rows``. Intended for small trees and column-major ``x``."""
        stack = [(0, rows)] if len(rows) else []
        while stack:
            node, rows = stack.pop()
            if self.feature[node] == LEAF:
                yield int(node), rows
            else:
                is_left = x[:, self.feature[node]].take(rows) <= self.threshold[node]
                branches = (self.right[node], rows.compress(~is_left)), (
                    self.left[node],
                    rows.compress(is_left),
                )
                stack += [branch for branch in branches if len(branch[1])]

    def votes(self, x: np.ndarray) -> np.ndarray:
        negatives, positives = self.counts.take(self.route(x), axis=1)
        return np.rint(positives / (negatives + positives) * VOTE_SCALE).astype(
            np.int64
        )


def sample_features(
    nodes: np.ndarray, attempts: np.ndarray, width: int, count: int, *seed: int
) -> np.ndarray:
    """Sample ``count`` candidate features per node. Each retry takes the next batch from the node's permutation."""
    order = row_uniforms(nodes[:, None] * width + np.arange(width), *seed).argsort(
        axis=1
    )
    return np.take_along_axis(
        order,
        np.minimum(attempts * count, width - count)[:, None] + np.arange(count),
        axis=1,
    )


class RankedRows:
    """Labelled rows whose feature values are rank-encoded once and reused across trees."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        uniques, ranks = zip(*map(_factorize, x.T))
        self.offsets = np.cumsum([0, *map(len, uniques)])
        self.rank_bits = max(map(len, uniques)).bit_length()
        self.values = np.concatenate(uniques)
        self.ranks = np.array(ranks)
        self.y = y

    def grow(
        self, weights: np.ndarray, features_per_split: int, max_depth: float, *seed: int
    ) -> ArrayTree:
        """Grow a tree using integer sample ``weights``. All open nodes are split together by exact threshold search.

        Before ``max_depth``, a node becomes a leaf only if its rows have the same label or identical features.
        """
        sample = _SampledRows(self, weights)
        n_features = len(self.ranks)
        max_nodes = 2 * sample.size
        feature = np.full(max_nodes, LEAF)
        threshold = np.zeros(max_nodes)
        left = np.zeros(max_nodes, np.int64)
        rows, slot, totals = (
            np.arange(sample.size),
            np.zeros(sample.size, np.intp),
            sample.totals,
        )
        (nodes, depth, attempts), counts, n_nodes = (
            np.zeros((3, 1), np.int64),
            [totals],
            1,
        )
        while True:
            is_open = (
                totals.all(axis=0)
                & (depth < max_depth)
                & (attempts * features_per_split < n_features)
            )
            open_slots, active_rows = np.flatnonzero(is_open), np.flatnonzero(
                is_open.take(slot)
            )
            if not len(open_slots):
                right = np.where(feature[:n_nodes] == LEAF, 0, left[:n_nodes] + 1)
                return ArrayTree(
                    feature[:n_nodes],
                    threshold[:n_nodes],
                    left[:n_nodes],
                    right,
                    np.hstack(counts),
                )
            nodes, depth, attempts, totals = (
                arr.take(open_slots, axis=-1)
                for arr in (nodes, depth, attempts, totals)
            )
            if len(active_rows) < len(rows):
                rows = rows.take(active_rows)
                slot = slot.take(active_rows)
            slot = (is_open.cumsum() - 1).take(slot)
            candidates = sample_features(
                nodes, attempts, n_features, features_per_split, *seed
            )
            split_slots, best_features, low, high, left_counts = sample.best_cuts(
                rows, slot, candidates, totals
            )
            parents = nodes.take(split_slots)
            child_offsets = 2 * np.arange(len(split_slots))
            offsets = self.offsets.take(best_features)
            feature[parents], left[parents] = best_features, n_nodes + child_offsets
            threshold[parents] = between(
                self.values.take(offsets + low), self.values.take(offsets + high)
            )
            counts.append(
                np.stack(
                    [left_counts, totals.take(split_slots, axis=1) - left_counts],
                    axis=2,
                ).reshape(2, -1)
            )

            # Append the children to the node list. A node with no valid split keeps its rows for a retry.
            next_slot = np.arange(len(nodes))
            column = np.zeros(len(nodes), np.intp)
            split_rank, attempts = (
                np.full(len(nodes), (1 << self.rank_bits) - 1),
                attempts + 1,
            )
            (
                next_slot[split_slots],
                column[split_slots],
                split_rank[split_slots],
                attempts[split_slots],
            ) = (len(nodes) + child_offsets, best_features, high, n_features)
            slot = next_slot.take(slot) + sample.reach(rows, slot, column, split_rank)
            nodes, n_nodes = np.append(
                nodes, n_nodes + np.arange(2 * len(split_slots))
            ), n_nodes + 2 * len(split_slots)
            depth = np.append(depth, depth.take(split_slots).repeat(2) + 1)
            attempts = np.append(attempts, np.zeros(2 * len(split_slots), np.int64))
            totals = np.hstack([totals, counts[-1]])


class _SampledRows:
    """One tree's sampled rows, with rank, label and sample weight bit-packed into one integer per feature and row.

    Uses int32 where the packed values fit, since it sorts twice as fast as int64.
    """

    def __init__(self, ranked: RankedRows, weights: np.ndarray):
        rows = np.flatnonzero(weights > 0)
        weights = weights.take(rows).astype(np.int32)
        y = ranked.y.take(rows).astype(np.int32)
        self.size = len(rows)
        self.totals = np.bincount(y, weights, 2).astype(np.int64)[:, None]
        self.tally_bits = int(weights.max()).bit_length() + 1
        self.bits, self.label_bit = (
            ranked.rank_bits + self.tally_bits,
            1 << self.tally_bits - 1,
        )
        self.cells = ranked.ranks.take(rows, axis=1).astype(
            _int_dtype_for_bits(self.bits), copy=False
        )
        self.cells <<= self.tally_bits
        self.cells |= y * self.label_bit | weights
        # Pack positive counts into the high bits so that one cumulative sum counts both labels.
        self.tallies = np.append(
            np.arange(self.label_bit), np.arange(self.label_bit) << _COUNT_BITS
        )

    def reach(
        self,
        rows: np.ndarray,
        slot: np.ndarray,
        features: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of rows whose rank in their slot's feature is at least that slot's split rank."""
        return self._of(rows, slot, features) >= (ranks << self.tally_bits).astype(
            self.cells.dtype
        ).take(slot)

    def best_cuts(
        self,
        rows: np.ndarray,
        slot: np.ndarray,
        candidates: np.ndarray,
        totals: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the splittable slots with each best split's feature, adjacent ranks and left-child label counts.

        Ties go to the earliest feature in ``candidates``, then to the lowest threshold.
        """
        slot_keys = (
            slot.astype(_int_dtype_for_bits(self.bits + len(candidates).bit_length()))
            << self.bits
        )
        packed_totals = totals[0] | totals[1] << _COUNT_BITS
        count_offsets = packed_totals.cumsum() - packed_totals
        min_cost = np.full(len(candidates), np.inf)
        best_features, low, high, best_counts = np.zeros((4, len(candidates)), np.int64)
        for features in candidates.T:
            keys = self._of(rows, slot, features) | slot_keys
            keys.sort()
            cuts = self.boundaries(keys)
            cut_slots = (keys.take(cuts) >> self.bits).astype(np.intp)
            left_counts = self.tallies.take(
                keys & 2 * self.label_bit - 1
            ).cumsum().take(cuts) - count_offsets.take(cut_slots)
            cost = _gini_cost(left_counts) + _gini_cost(
                packed_totals.take(cut_slots) - left_counts
            )
            prev_min = min_cost.copy()
            np.minimum.at(min_cost, cut_slots, cost)
            best = np.flatnonzero(
                cost == np.where(min_cost < prev_min, min_cost, -1.0).take(cut_slots)
            )
            cut_slots = cut_slots.take(best)
            is_first = np.ones(len(best), bool)
            is_first[1:] = cut_slots[1:] != cut_slots[:-1]
            cut_slots = cut_slots[is_first]
            best = best[is_first]
            cuts, best_features[cut_slots], best_counts[cut_slots] = (
                cuts.take(best),
                features.take(cut_slots),
                left_counts.take(best),
            )
            low[cut_slots], high[cut_slots] = keys.take(cuts), keys.take(cuts + 1)
        split_slots = np.flatnonzero(min_cost < np.inf)
        low, high = (
            (packed.take(split_slots) & (1 << self.bits) - 1) >> self.tally_bits
            for packed in (low, high)
        )
        return (
            split_slots,
            best_features.take(split_slots),
            low,
            high,
            np.array(_unpack_label_counts(best_counts.take(split_slots))),
        )

    def boundaries(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return the candidate cut points, each as the index of the last row before the split.

        The best split never lies between two values whose rows all have the same label (Fayyad and Irani, 1992).
        """
        changed_bits = sorted_keys[1:] ^ sorted_keys[:-1]
        run_ends = np.flatnonzero(changed_bits >= 1 << self.tally_bits)
        is_positive = sorted_keys & self.label_bit != 0
        # Negatives sort first within a run of equal values, so its first and last rows show which labels it contains.
        has_positive, has_negative = np.ones((2, len(run_ends) + 1), bool)
        has_positive[:-1], has_negative[1:] = is_positive.take(run_ends), ~is_positive[
            1:
        ].take(run_ends)
        is_mixed = (has_positive[1:] | has_positive[:-1]) & (
            has_negative[1:] | has_negative[:-1]
        )
        return run_ends.compress(
            is_mixed & (changed_bits < 1 << self.bits).take(run_ends)
        )

    def _of(
        self, rows: np.ndarray, slot: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        flat_indices = (features * self.size).take(slot)
        flat_indices += rows
        return self.cells.take(flat_indices)


def _factorize(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each row's index into them, without sorting the full column."""
    encoded = pa.array(column).dictionary_encode()
    uniques, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, ranks.astype(np.int32).take(encoded.indices.to_numpy())


def _int_dtype_for_bits(bits: int) -> type:
    return np.int32 if bits < 32 else np.int64


def _unpack_label_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tallies & (1 << _COUNT_BITS) - 1, tallies >> _COUNT_BITS


def _gini_cost(tallies: np.ndarray) -> np.ndarray:
    negatives, positives = (
        counts.astype(float) for counts in _unpack_label_counts(tallies)
    )
    return negatives * positives / (negatives + positives)


def between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoints, falling back to ``low`` where no double lies between the two values."""
    midpoint = low / 2 + high / 2
    return np.where((low <= midpoint) & (midpoint < high), midpoint, low)
