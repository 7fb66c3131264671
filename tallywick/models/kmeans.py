"""K-means for several cluster counts, fitted in shared passes over the data.

As in k-means|| (Bahmani et al., 2012), a few passes sample candidate centres and weight each by the number of rows
nearest to it. This weighted summary is reused for every cluster count and restart. The best initialisation for each
count is then refined with Lloyd's algorithm on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from tallywick.functions.columns import double_sql, quoted
from tallywick.models.newton import ConvergenceError
from tallywick.operators.blocks import Block, Blocks, row_uniforms
from tallywick.operators.moments import Moments

_CANDIDATES_PER_DRAW = 128
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 300


class KMeansResult(NamedTuple):
    """Cluster centres, row counts per cluster, and the sum of squared distances from rows to their nearest centre."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(x.T, centres.T))


def _find_nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, using a matrix product.

    Shifting the origin to one of the centres limits the loss of floating-point precision.
    """
    origin = centres[len(centres) // 2]
    x, centres = x - origin, centres - origin
    half_squared_norms = (centres * centres).sum(axis=1) / 2
    return np.concatenate(
        [
            (half_squared_norms - x[i : i + 1024] @ centres.T).argmin(axis=1)
            for i in range(0, len(x), 1024)
        ]
    )


def _compute_cluster_sums(
    x: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of offsets and squared distances from the centre."""
    nearest = _find_nearest_centres(x, centres)
    offsets = x - centres[nearest]
    columns = [np.ones(len(x)), *offsets.T, np.einsum("ij,ij->i", offsets, offsets)]
    return np.column_stack(
        [np.bincount(nearest, column * weights, len(centres)) for column in columns]
    )


def _compute_centre_shifts(sums: np.ndarray) -> np.ndarray:
    return sums[:, 1:-1] / np.maximum(sums[:, :1], 1)


def _sample_candidates(
    blocks: Blocks, centres: np.ndarray | None, *seed: int
) -> np.ndarray:
    """Sample distinct rows with probability proportional to their squared distance from the nearest of ``centres``."""

    def take_lowest_keys(*samples: np.ndarray) -> np.ndarray:
        rows = np.concatenate(samples)
        return rows[np.argsort(rows[:, 0])[:_CANDIDATES_PER_DRAW]]

    def sample_block(block: Block) -> np.ndarray:
        x = block.x
        weights = (
            np.ones(len(x))
            if centres is None
            else ((x - centres[_find_nearest_centres(x, centres)]) ** 2).sum(axis=1)
        )
        is_new = weights > 0
        return take_lowest_keys(
            np.column_stack(
                [
                    -np.log(row_uniforms(block.key[is_new], *seed)) / weights[is_new],
                    x[is_new],
                ]
            )
        )

    return np.unique(blocks.reduce(sample_block, take_lowest_keys)[:, 1:], axis=0)


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centres with the lowest inertia from several k-means++ runs on the weighted summary."""
    if len(points) <= k:
        return points[np.arange(k) % len(points)]
    runs = []
    for _ in range(_NUM_RESTARTS):
        centres, sampling_weights = points[:0], weights
        for _ in range(k):
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            previous_centres = centres
            centres = centres + _compute_centre_shifts(
                _compute_cluster_sums(points, centres, weights)
            )
            if np.abs(centres - previous_centres).max() <= 1e-9 * np.ptp(points):
                break
        runs.append(
            (weights @ _squared_distances(points, centres).min(axis=1), centres)
        )
    best_centres = min(runs, key=lambda run: run[0])[1]
    return best_centres[np.lexsort(best_centres.T[::-1])]


def fit_kmeans(
    blocks: Blocks,
    k_values: Sequence[int],
    tolerance: float = 1e-3,
    seed: int = 42,
    max_passes: int = _MAX_ITERATIONS,
) -> list[KMeansResult]:
    """Fit k-means for each cluster count in ``k_values``. The blocks must have a ``key`` field.

    A fit converges when each centre is within ``tolerance`` feature standard deviations of the mean of its rows.
    Cluster sizes and inertia come from its final pass. Raises ``ConvergenceError`` if convergence takes more than
    ``max_passes``.
    """
    candidates = _sample_candidates(blocks, None, seed, 0)
    for sampling_round in range(1, max(k_values) + 1):
        new_candidates = _sample_candidates(blocks, candidates, seed, sampling_round)
        candidates = np.vstack([candidates, new_candidates])
        if not len(new_candidates) or len(candidates) >= 8 * max(k_values):
            break
    sums, moments = blocks.reduce(
        lambda block: (_compute_cluster_sums(block.x, candidates), Moments.of(block.x))
    )
    has_rows = sums[:, 0] > 0
    summary = (candidates + _compute_centre_shifts(sums))[has_rows]
    weights = sums[has_rows, 0]
    initial_centres = [
        _select_initial_centres(summary, weights, k, np.random.default_rng([seed, k]))
        for k in k_values
    ]

    unconverged, results, shift_threshold = (
        dict(enumerate(initial_centres)),
        {},
        tolerance * moments.divisor,
    )
    for _ in range(max_passes):
        if not unconverged:
            break
        totals = blocks.reduce(
            lambda block, current=unconverged: {
                i: _compute_cluster_sums(block.x, centres)
                for i, centres in current.items()
            }
        )
        shifts = {i: _compute_centre_shifts(total) for i, total in totals.items()}
        for i, total in totals.items():
            results[i] = KMeansResult(
                unconverged[i], total[:, 0].astype(np.int64), float(total[:, -1].sum())
            )
        unconverged = {
            i: unconverged[i] + shift
            for i, shift in shifts.items()
            if (np.abs(shift) > shift_threshold).any()
        }
    if unconverged:
        raise ConvergenceError(f"k-means did not settle in {max_passes} passes")
    return [results[i] for i in range(len(initial_centres))]


def with_clusters(
    df: DataFrame, features: Sequence[str], solutions: Sequence[np.ndarray]
) -> DataFrame:
    """Return each row once per set of centres, with ``k``, the nearest ``cluster`` and its ``squared_distance``."""
    max_k = max(map(len, solutions))
    padded = np.array(
        [
            np.pad(centres, ((0, max_k - len(centres)), (0, 0)), constant_values=np.inf)
            for centres in solutions
        ]
    )

    def build_distance_sql(cluster_id: int) -> str:
        coordinates = (
            f"array({', '.join(map(double_sql, axis))})[_solution]"
            for axis in padded[:, cluster_id].T
        )
        diffs = [
            f"({quoted(name)} - {coordinate})"
            for name, coordinate in zip(features, coordinates, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    exploded_df = df.select(
        "*", posexplode(lit(list(map(len, solutions)))).alias("_solution", "k")
    )
    return exploded_df.withColumn(
        "_distances", expr(f"array({', '.join(map(build_distance_sql, range(max_k)))})")
    ).selectExpr(
        "* EXCEPT (_solution, _distances)",
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
        "array_min(_distances) AS squared_distance",
    )
