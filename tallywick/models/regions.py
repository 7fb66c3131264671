"""Spatial partitioning into balanced regions in any dimension, and radius neighbour search within a region."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallywick.functions.columns import as_columns

_SAMPLES_PER_REGION = 64
# Limits the tree, which is serialised with every task, to about 2 MB.
_MOST_DRAWS = 1 << 19
_BOUNDARY_FRACTION = 0.02
_QUERIES_PER_BOX = 128
# Pruning bounds are widened by this factor so that rounding errors never exclude a true neighbour.
_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True, eq=False)
class RegionTree:
    """A k-d tree whose leaves are the regions. The root is node 0, and ``left`` is 0 for a leaf.

    A point goes to ``left`` if its coordinate on ``axis`` is at most ``cut``, and otherwise to ``left + 1``. ``seam``
    is a narrow boundary interval around the split whose points connect the two sides. ``sizes`` are estimates.
    """

    axis: np.ndarray
    cut: np.ndarray
    seam: np.ndarray
    left: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, coord_cols: Sequence[str], region_points: int
    ) -> RegionTree:
        """Bisect distinct points on their highest-variance axis until regions hold about ``region_points`` or fewer.

        As in range partitioning, the splits come from a bounded sample and do not affect results. Beyond
        about 16,000 regions, the regions grow in size rather than in number.
        """
        stride = max(
            1,
            region_points // _SAMPLES_PER_REGION,
            math.ceil(points_df.count() / _MOST_DRAWS),
        )
        sample_df = points_df.select(as_columns(coord_cols)).where(
            pmod(xxhash64(*as_columns(coord_cols)), lit(stride)) == 0
        )
        node_samples = [
            np.column_stack(sample_df.limit(2 * _MOST_DRAWS).toArrow().columns)
        ]
        nodes = []
        leaf_size = max(
            region_points // stride, min(region_points, _SAMPLES_PER_REGION)
        )
        while len(nodes) < len(node_samples):
            x, node_samples[len(nodes)] = node_samples[len(nodes)], None
            if len(x) <= leaf_size:
                nodes.append((0, 0.0, (0.0, 0.0), 0, len(x) * stride))
                continue
            axis = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), -1).argmax()
            values = np.sort(x[:, axis])
            threshold = values[min(len(x) // 2, values.searchsorted(values[-1])) - 1]
            split_idx = values.searchsorted(threshold, "right")
            margin = math.ceil(_BOUNDARY_FRACTION * len(x))
            boundary = (
                values[max(split_idx - margin, 0)],
                values[min(split_idx + margin, len(x)) - 1],
            )
            nodes.append(
                (axis, threshold, boundary, len(node_samples), len(x) * stride)
            )
            node_samples += [x[x[:, axis] <= threshold], x[x[:, axis] > threshold]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, x: np.ndarray, across_seam: bool = False) -> np.ndarray:
        """Return the region of each point.

        With ``across_seam``, a point takes the opposite branch at the first boundary interval that contains it.
        """
        nodes = np.zeros(len(x), np.intp)
        active_idx = np.arange(len(x))
        can_cross = np.full(len(x), across_seam)
        while len(active_idx := active_idx[self.left[nodes[active_idx]] > 0]):
            current = nodes[active_idx]
            value = x[active_idx, self.axis[current]]
            crosses = (
                can_cross[active_idx]
                & (self.seam[current, 0] <= value)
                & (value <= self.seam[current, 1])
            )
            nodes[active_idx], can_cross[active_idx[crosses]] = (
                self.left[current] + ((value > self.cut[current]) != crosses),
                False,
            )
        return nodes

    def within_reach(
        self, x: np.ndarray, radius: float | np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region with the indices of points in it or within ``radius`` of it (scalar or per point)."""
        stack = [(0, np.arange(len(x)), np.zeros(x.shape))]
        sq_radius = np.broadcast_to(_TOLERANCE_FACTOR * radius**2, len(x))
        while stack:
            node, row_idx, offsets = stack.pop()
            if not self.left[node]:
                yield node, row_idx
                continue
            axis = self.axis[node]
            for child, direction in ((self.left[node], 1), (self.left[node] + 1, -1)):
                child_offsets = offsets.copy()
                child_offsets[:, axis] = np.maximum(
                    offsets[:, axis], direction * (x[row_idx, axis] - self.cut[node])
                )
                if (
                    in_radius := _squared_lengths(child_offsets) <= sq_radius[row_idx]
                ).any():
                    stack.append((child, row_idx[in_radius], child_offsets[in_radius]))


def find_neighbours(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, ascending candidate target indices and a neighbour mask for each small bounding box."""
    stack = [(np.arange(len(queries)), np.arange(len(targets)))] if len(queries) else []
    while stack:
        query_idx, target_idx = stack.pop()
        x, candidates = queries[query_idx], targets[target_idx]
        low, high = x.min(axis=0), x.max(axis=0)
        target_idx = target_idx[
            _squared_lengths(candidates - candidates.clip(low, high))
            <= _TOLERANCE_FACTOR * radius**2
        ]
        if len(target_idx) and len(query_idx) > _QUERIES_PER_BOX:
            stack += [
                (half, target_idx)
                for half in np.array_split(
                    query_idx[x[:, (high - low).argmax()].argsort()], 2
                )
            ]
        elif len(target_idx):
            yield query_idx, target_idx, _are_neighbours(x, targets[target_idx], radius)


def _are_neighbours(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> np.ndarray:
    """Compute the neighbour mask with a matrix product, rechecking pairs within rounding error of the radius."""
    a, b = queries - queries[0], targets - queries[0]
    a_squared = _squared_lengths(a)
    b_squared = _squared_lengths(b)
    sq_dist = np.column_stack([a, a_squared, np.ones(len(a))]) @ np.vstack(
        [-2 * b.T, np.ones(len(b)), b_squared]
    )
    error_bound = 1e-12 * (a_squared.max() + b_squared.max())
    is_neighbour = sq_dist < radius**2 - error_bound
    is_candidate = sq_dist <= radius**2 + error_bound
    if np.count_nonzero(is_candidate) > np.count_nonzero(is_neighbour):
        rows, cols = np.nonzero(is_candidate & ~is_neighbour)
        # Sum the squares in sorted order so that the result does not depend on the order of the axes.
        is_neighbour[rows, cols] = (
            np.sqrt(np.sort((queries[rows] - targets[cols]) ** 2, axis=1).sum(axis=1))
            <= radius
        )
    return is_neighbour


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
