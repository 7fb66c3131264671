"""Approximate mean silhouette score with Euclidean (not squared) distances, using all rows without a self-join.

Each cluster is summarised by patches: the weight, centroid and spread of its rows in each cell of a grid that is
finest at the cluster centroid. The number of patches does not grow with the row count, and mean distances are computed
between patches. In low dimensions the result is within about 0.005 of the exact pairwise value.

The mean distance to a cluster is at least the distance to its centroid and at most the root mean square distance. These
bounds prune all but a few candidates for a patch's nearest cluster without changing the result, so the cost is close to
linear in the number of clusters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, lit

from tallywick.functions.columns import quoted
from tallywick.models.regions import RegionTree
from tallywick.operators.blocks import matrix_column
from tallywick.operators.joins import lookup_join
from tallywick.session import checkpoint, ship_package, get_shuffle_partitions

# Cell side length as a fraction of the outer half-width of the cell's square shell around the centroid.
_CELL_SIZE_RATIO = 0.25
_MIN_SHELL_RADIUS = 1 / 16
_CLUSTERS_PER_TILE = 512
_PROBE_BATCH_SIZE = 64
_TOLERANCE_FACTOR = 1 + 1e-9


def mean_silhouette(
    df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    by: Sequence[str],
    weight: str | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Compute the mean ``silhouette`` per ``by`` group. It is null with one cluster, and singleton clusters score 0.

    A pre-aggregated row may represent ``weight`` rows with a mean squared distance ``spread`` from it.
    """
    axes = [f"x{i}" for i in range(len(features))]
    points_df = df.selectExpr(
        *by,
        f"{quoted(cluster_col)} AS cluster",
        f"double({quoted(weight) if weight else 1}) AS weight",
        f"double({quoted(spread) if spread else 0}) AS spread",
        *[f"double({quoted(name)}) AS {axis}" for name, axis in zip(features, axes)],
    )
    distances_df = _compute_mean_distances(
        checkpoint(_aggregate_by_grid_cell(points_df, axes, by)), axes, by
    )
    per_patch_df = distances_df.groupBy(*by, "patch", "weight").agg(
        F.min("own").alias("a"), F.min("other").alias("b")
    )
    score = "if(b IS NULL, NULL, coalesce(try_divide(b - a, greatest(a, b)), 0))"
    # Round so that identical clusterings tie exactly, regardless of summation order.
    return per_patch_df.groupBy(*by).agg(
        expr(f"round(sum(weight * {score}) / sum(weight), 6) AS silhouette")
    )


def _centroid_aggregates(axes: Sequence[str], prefix: str = "") -> list[Column]:
    """Build aggregate expressions for the total weight, the centroid and the mean squared distance from it."""
    means = {axis: f"sum(weight * {axis}) / sum(weight)" for axis in axes}
    second_moment = f"sum(weight * (spread + {' + '.join(f'{axis} * {axis}' for axis in axes)})) / sum(weight)"
    spread = f"greatest({second_moment} - {' - '.join(f'pow({mean}, 2)' for mean in means.values())}, 0D)"
    aggregates = {"weight": "sum(weight)", "spread": spread, **means}
    return [expr(f"{sql} AS {prefix}{name}") for name, sql in aggregates.items()]


def _aggregate_by_grid_cell(
    rows: DataFrame, axes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Group each cluster's rows by grid cell. Cell size doubles as the distance to the centroid doubles."""
    keys = [*by, "cluster"]
    points_df = lookup_join(
        rows,
        rows.groupBy(keys).agg(*_centroid_aggregates(axes, "cluster_")),
        keys,
        null_safe=True,
    )
    points_df = points_df.withColumns(
        {axis: expr(f"{axis} - cluster_{axis}") for axis in axes}
    )
    radius = f"greatest({', '.join(f'abs({axis})' for axis in axes)}, sqrt(cluster_spread) * {_MIN_SHELL_RADIUS}D)"
    points_df = points_df.withColumn("shell", expr(f"ceil(log2({radius}))"))
    cells = [
        expr(f"floor({axis} / pow(2, shell) / {_CELL_SIZE_RATIO}D) AS cell_{axis}")
        for axis in axes
    ]
    patches_df = points_df.groupBy(
        *keys, *[f"cluster_{axis}" for axis in axes], "shell", *cells
    ).agg(*_centroid_aggregates(axes))
    return patches_df.selectExpr(
        *by,
        "xxhash64(cluster) AS cluster",
        f"xxhash64(cluster, shell, {', '.join(f'cell_{axis}' for axis in axes)}) AS patch",
        "weight",
        "spread",
        *[f"{axis} + cluster_{axis} AS {axis}" for axis in axes],
        *[f"cluster_{axis}" for axis in axes],
    )


def _compute_mean_distances(
    patches_df: DataFrame, axes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each patch's mean distance to its ``own`` cluster and the nearest ``other`` one, per tile of clusters.

    A clustering uses one tile unless it has very many clusters, which are then partitioned by centroid region. A patch
    is evaluated in its own tile first, then only in regions closer than the nearest other cluster found there.
    """
    tiled_df = patches_df.selectExpr(
        "*", "0 AS tile", "true AS is_probe", "true AS is_target"
    )
    counts_df = patches_df.groupBy(*by).agg(
        approx_count_distinct("cluster").alias("clusters")
    )
    if counts_df.where(col("clusters") > _CLUSTERS_PER_TILE).isEmpty():
        return _compute_tile_distances(tiled_df, axes, by)
    centroid_cols = [f"cluster_{axis}" for axis in axes]
    tree = RegionTree.fit(
        checkpoint(patches_df.select(centroid_cols).distinct()),
        centroid_cols,
        _CLUSTERS_PER_TILE,
    )
    own_tile_df = _compute_tile_distances(
        tiled_df.withColumn(
            "tile", matrix_column(tree.home, centroid_cols).cast("int")
        ),
        axes,
        by,
    )
    own_tile_df = checkpoint(own_tile_df)

    def replicate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[axis].to_numpy() for axis in axes])
            own_tile = batch["tile"].to_numpy()
            for region, row_idx in tree.within_reach(
                x, batch["other"].fill_null(np.inf).to_numpy()
            ):
                replicas = batch.take(row_idx[own_tile[row_idx] != region])
                tile = pa.array(np.full(len(replicas), region, np.int32))
                yield replicas.set_column(
                    replicas.schema.get_field_index("tile"), "tile", tile
                )

    replicas_df = own_tile_df.mapInArrow(
        replicate_probes, own_tile_df.schema
    ).withColumn("is_target", lit(False))
    cross_tile_df = replicas_df.union(
        own_tile_df.withColumn("is_probe", lit(False))
    ).drop("own", "other")
    return own_tile_df.union(_compute_tile_distances(cross_tile_df, axes, by))


def _compute_tile_distances(
    tiled_df: DataFrame, axes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the probe rows of each tile with their mean distances to the targets in that tile."""
    ship_package()

    def compute_distances(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), (axes[0], "ascending")])
        cluster, weight, spread = (
            table[name].to_numpy() for name in ("cluster", "weight", "spread")
        )
        probes, targets = (
            np.flatnonzero(table[name].to_numpy()) for name in ("is_probe", "is_target")
        )
        coords = np.column_stack([table[axis].to_numpy() for axis in axes])
        intra_dist, inter_dist = np.full((2, len(cluster)), np.nan)
        for batch, candidates in _candidates(
            probes, targets, cluster, coords, weight, spread
        ):
            intra_dist[batch], inter_dist[batch] = _distances_to_clusters(
                batch, candidates, cluster, coords, weight, spread
            )
        for name, values in (("own", intra_dist), ("other", inter_dist)):
            table = table.append_column(
                name, pa.array(values, mask=~np.isfinite(values))
            )
        return table.take(probes)

    schema = tiled_df.selectExpr(
        "*", "weight AS own", "weight AS other"
    ).schema.toNullable()
    repartitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df.sparkSession), *by, "tile"
    )
    return repartitioned_df.groupBy(*by, "tile").applyInArrow(compute_distances, schema)


def _candidates(
    probes: np.ndarray,
    targets: np.ndarray,
    cluster: np.ndarray,
    coords: np.ndarray,
    weight: np.ndarray,
    spread: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probes with the targets in their own clusters and in their candidate nearest clusters."""
    cluster_ids, cluster_idx = np.unique(cluster[targets], return_inverse=True)

    def average_by_cluster(values: np.ndarray) -> np.ndarray:
        return np.bincount(cluster_idx, weight[targets] * values) / np.bincount(
            cluster_idx, weight[targets]
        )

    centroids = np.column_stack(
        [average_by_cluster(values) for values in coords[targets].T]
    )
    cluster_spreads = average_by_cluster(
        spread[targets] + ((coords[targets] - centroids[cluster_idx]) ** 2).sum(axis=1)
    )
    for start in range(0, len(probes) if len(targets) else 0, _PROBE_BATCH_SIZE):
        batch = probes[start : start + _PROBE_BATCH_SIZE]
        lower_bound = sum(
            np.subtract.outer(a, b) ** 2 for a, b in zip(coords[batch].T, centroids.T)
        )
        is_own = cluster[batch, None] == cluster_ids
        upper_bound = np.where(
            is_own, np.inf, lower_bound + cluster_spreads + spread[batch, None]
        ).min(axis=1, keepdims=True)
        yield batch, targets[
            (is_own | (lower_bound <= _TOLERANCE_FACTOR * upper_bound)).any(axis=0)[
                cluster_idx
            ]
        ]


def _distances_to_clusters(
    probes: np.ndarray,
    targets: np.ndarray,
    cluster: np.ndarray,
    coords: np.ndarray,
    weight: np.ndarray,
    spread: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's mean intra-cluster and nearest-cluster distances, or infinity where undefined."""
    centroid_sq_dist = sum(
        np.subtract.outer(a, b) ** 2
        for a, b in zip(coords[probes].T, coords[targets].T)
    )
    pair_spread = np.add.outer(spread[probes], spread[targets])
    mean_sq_dist = centroid_sq_dist + pair_spread
    # Root mean square distance minus the second-order term of its expansion for two circular patches.
    spread_ratio = pair_spread / np.maximum(mean_sq_dist, 1e-300)
    distance = np.sqrt(mean_sq_dist) * (
        1 - spread_ratio * (2 - spread_ratio) / (4 * coords.shape[1])
    )
    cluster_ids, starts = np.unique(cluster[targets], return_index=True)
    sums = np.add.reduceat(distance * weight[targets], starts, axis=1)
    sizes = np.add.reduceat(weight[targets], starts)
    is_own = cluster[probes, None] == cluster_ids
    intra_dist = np.where(is_own & (sizes > 1), sums / np.maximum(sizes - 1, 1), np.inf)
    return intra_dist.min(axis=1), np.where(is_own, np.inf, sums / sizes).min(axis=1)
