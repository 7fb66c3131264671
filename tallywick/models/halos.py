"""Neighbour graph for exact high-dimensional density clustering, built from k-d tree regions and their halos.

In high dimensions a region's halo holds far more points than the region itself, so most points are resolved without
it. Each region is first clustered locally. A local core point is also a global core point, and the few points in the
boundary overlaps merge a cluster's components across regions. Each point is then replicated to the regions whose halo
contains it, except those where its own component is the largest. For any two neighbours in different components, at
least one is therefore sent to the other's region. The interior of a dense cluster is not replicated, regardless of
its density.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallywick.functions.columns import quoted
from tallywick.models.regions import RegionTree, find_neighbours
from tallywick.operators.blocks import Block, flat_map_blocks, matrix_column
from tallywick.operators.bounded import collect_bounded, create_local_dataframe
from tallywick.operators.components import (
    connected_components,
    local_connected_components,
)
from tallywick.operators.joins import lookup_join
from tallywick.session import get_shuffle_partitions, stored

POINTS_PER_REGION = 8_192

_TILES_PER_TASK = 8
_INITIAL_TARGET_SLICE = slice(None, None, 8)
_LARGE_COMPONENT_SIZE = 128


class NeighbourGraph(NamedTuple):
    """A graph whose nodes are components of a cluster or single points, each identified by its lowest key.

    ``members`` maps each row to its ``node``. ``nodes`` holds each node's ``neighbours`` count, which is exact for
    non-core nodes. ``links`` has an edge for every pair of nodes ``a`` and ``b`` with neighbouring points: in that
    order if ``a`` is not core, and in either order otherwise.
    """

    members: DataFrame
    nodes: DataFrame
    links: DataFrame


def build_neighbour_graph(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    radius: float,
    min_samples: int,
    region_points: int,
) -> NeighbourGraph:
    """Build the neighbour graph with about ``region_points`` points per task.

    ``members`` includes the ``key`` column and the coordinate columns ``x0``, ``x1`` and so on.
    """
    axes = [f"x{i}" for i in range(len(features))]
    coordinates = [
        f"double({quoted(name)}) AS {axis}" for name, axis in zip(features, axes)
    ]
    rows = df.selectExpr(f"bigint({quoted(key)}) AS key", *coordinates)
    points = stored(
        rows.groupBy(axes).agg(
            F.min("key").alias("point"), F.count("*").alias("weight")
        ),
        "points",
    )
    regions = RegionTree.fit(points, axes, region_points)
    labelled_points = stored(
        _with_local_components(
            points, axes, regions, radius, min_samples, region_points
        ),
        "pieces",
    )
    pair_counts = stored(
        _count_neighbours(labelled_points, axes, regions, radius, region_points),
        "contacts",
    )
    neighbour_counts = pair_counts.groupBy(col("a").alias("node")).agg(
        F.sum("count").alias("neighbours")
    )
    core_nodes = labelled_points.where("is_settled").select(
        "node", lit(min_samples).cast("long").alias("neighbours")
    )
    nodes = (
        neighbour_counts.union(core_nodes)
        .groupBy("node")
        .agg(F.max("neighbours").alias("neighbours"))
    )
    members = lookup_join(rows, labelled_points.select(*axes, "node"), axes)
    return NeighbourGraph(
        members, nodes, pair_counts.select("a", "b").where("a != b").distinct()
    )


def _with_local_components(
    points: DataFrame,
    axes: Sequence[str],
    regions: RegionTree,
    radius: float,
    min_samples: int,
    region_points: int,
) -> DataFrame:
    """Add each point's ``region`` and ``node``, and an ``is_settled`` flag for known core points."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        keys = tile["point"].to_numpy()
        x = _to_coordinate_matrix(tile, axes)
        weights = tile["weight"].to_numpy()
        core_keys, labels = _find_local_components(
            keys, x, weights, radius, min_samples
        )
        return pa.table({"point": core_keys, "label": labels})

    region_ids = matrix_column(
        lambda x: np.column_stack([regions.home(x), regions.home(x, True)]),
        axes,
        vector=True,
    )
    assigned_points = points.withColumn("sides", region_ids.cast("array<int>"))
    replicated_points = assigned_points.withColumn(
        "region", explode(array_distinct("sides"))
    ).drop("sides")
    chunk_counts = np.ceil(
        np.where(regions.left == 0, regions.sizes, 0) / region_points
    ).astype(int)
    chunk_counts_df = create_local_dataframe(
        points.sparkSession,
        enumerate(chunk_counts.clip(1).tolist()),
        "region int, chunks int",
    )
    # A boundary point is hashed independently in its two regions, which also connects the chunks of a large region.
    tiles = replicated_points.join(broadcast(chunk_counts_df), "region").selectExpr(
        "*", "pmod(xxhash64(point, region), chunks) AS chunk"
    )
    tile_labels = _partition_by_tile(
        tiles, chunk_counts.sum(), "region", "chunk"
    ).applyInArrow(cluster_tile, "point long, label long")
    labels = stored(
        tile_labels.groupBy("point").agg(
            F.min("label").alias("a"), F.max("label").alias("b")
        ),
        "labels",
    )

    boundary_edges = (
        labels.where("a != b").selectExpr("0 AS graph", "a", "b").distinct()
    )
    components = connected_components(boundary_edges, ["graph"]).selectExpr(
        "node AS a", "component"
    )
    labelled_points = assigned_points.join(
        lookup_join(labels, components, ["a"], "left"), "point", "left"
    )
    output_exprs = [
        "sides[0] AS region",
        "coalesce(component, a, point) AS node",
        "a IS NOT NULL AS is_settled",
    ]
    return labelled_points.selectExpr(*points.columns, *output_exprs)


def _find_local_components(
    keys: np.ndarray,
    x: np.ndarray,
    weights: np.ndarray,
    radius: float,
    min_samples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the local core points and, for each, the lowest key in its connected component.

    All points are first compared with a subsample, which is enough to resolve a dense region. The remaining
    comparisons are made only where they can affect the result.
    """

    def compute_core_mask(queries: np.ndarray, targets: slice) -> np.ndarray:
        counts = np.zeros(len(queries), np.int64)
        for rows, candidates, adjacency in find_neighbours(queries, x[targets], radius):
            counts[rows] = np.einsum("ij,j->i", adjacency, weights[targets][candidates])
        return counts >= min_samples

    is_core = compute_core_mask(x, _INITIAL_TARGET_SLICE)
    is_core[~is_core] = compute_core_mask(x[~is_core], slice(None))
    core_indices = np.flatnonzero(is_core)[keys[is_core].argsort()]
    x, remaining = x[core_indices], np.arange(len(core_indices))
    components = local_connected_components(
        *np.hstack(
            [
                [remaining, remaining],
                *_find_spanning_edges(
                    x, remaining, remaining[_INITIAL_TARGET_SLICE], radius
                ),
            ]
        )
    )
    edges, (labels, sizes) = [components], np.unique(components[1], return_counts=True)
    for label in labels[sizes > _LARGE_COMPONENT_SIZE]:
        members = remaining[components[1][remaining] == label]
        remaining = remaining[components[1][remaining] != label]
        edges += _find_spanning_edges(x, members, remaining, radius)
    edges += _find_spanning_edges(x, remaining, remaining, radius)
    return (
        keys[core_indices],
        keys[core_indices][local_connected_components(*np.hstack(edges))[1]],
    )


def _find_spanning_edges(
    x: np.ndarray, queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Yield a sparse edge set with the same connectivity as all query-target pairs within ``radius``."""
    for rows, candidates, adjacency in find_neighbours(x[queries], x[targets], radius):
        # Link each target only to its first neighbouring query, then link its other neighbouring queries to that one.
        matched_targets = np.flatnonzero(adjacency.any(axis=0))
        query_ids = queries[rows]
        adjacency = adjacency.T[matched_targets]
        first_query = adjacency.argmax(axis=1)
        order = first_query.argsort()
        representatives, starts = np.unique(first_query[order], return_index=True)
        group_indices, query_indices = np.nonzero(
            np.logical_or.reduceat(adjacency[order], starts)
        )
        yield np.array([targets[candidates[matched_targets]], query_ids[first_query]])
        yield np.array(
            [query_ids[query_indices], query_ids[representatives[group_indices]]]
        )


def _count_neighbours(
    labelled_points: DataFrame,
    axes: Sequence[str],
    regions: RegionTree,
    radius: float,
    region_points: int,
) -> DataFrame:
    """For each query node ``a`` and target node ``b``, count the rows of ``b`` near each halo point of ``a``."""
    component_sizes = labelled_points.groupBy(
        "region", expr("if(is_settled, node, NULL) AS piece")
    ).count()
    dominant = expr(
        "max_by(piece, if(piece IS NULL, NULL, struct(count, piece))) AS dominant"
    )
    region_stats = collect_bounded(
        component_sizes.groupBy("region").agg(dominant, F.sum("count").alias("size")),
        "regions",
    )
    emit_halo = partial(
        _emit_halo_points,
        regions,
        {row.region: row.dominant for row in region_stats},
        radius,
        axes,
    )
    schema = ", ".join(
        ["region int", "node long", *(f"{axis} double" for axis in axes)]
    )
    halo_points = stored(
        flat_map_blocks(labelled_points, axes, emit_halo, schema, node="node"),
        "visitors",
    )

    # Handle skew by chunking a region's own points and its halo points, then comparing every pair of chunks.
    region_sizes = {row.region: row.size for row in region_stats}
    chunk_size = 2 * region_points
    halo_counts = collect_bounded(halo_points.groupBy("region").count(), "regions")
    chunk_counts = [
        (region, 1 + count // chunk_size, 1 + region_sizes[region] // chunk_size)
        for region, count in halo_counts
    ]
    chunk_counts_df = broadcast(
        create_local_dataframe(
            labelled_points.sparkSession,
            chunk_counts,
            "region int, visiting int, visited int",
        )
    )

    def group_by_chunk_pair(
        df: DataFrame, hash_col: str, explode_col: str
    ) -> GroupedData:
        chunk = pmod(xxhash64(*axes), col(hash_col)).cast("int")
        df = df.join(chunk_counts_df, "region").withColumn(hash_col, chunk)
        df = df.withColumn(explode_col, explode(sequence(lit(0), col(explode_col) - 1)))
        return _partition_by_tile(
            df, sum(a * b for _, a, b in chunk_counts), "region", "visiting", "visited"
        )

    def count_tile_neighbours(queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by("node")
        partial_counts = [np.zeros((3, 0), np.int64)]
        query_nodes = queries["node"].to_numpy()
        target_nodes = targets["node"].to_numpy()
        weights = targets["weight"].to_numpy()
        for rows, candidates, adjacency in find_neighbours(
            _to_coordinate_matrix(queries, axes),
            _to_coordinate_matrix(targets, axes),
            radius,
        ):
            candidate_nodes, starts = np.unique(
                target_nodes[candidates], return_index=True
            )
            counts = np.add.reduceat(adjacency * weights[candidates], starts, axis=1)
            query_indices, node_indices = np.nonzero(counts)
            partial_counts.append(
                np.array(
                    [
                        query_nodes[rows[query_indices]],
                        candidate_nodes[node_indices],
                        counts[query_indices, node_indices],
                    ]
                )
            )
        pairs = pa.table(list(np.hstack(partial_counts)), names=["a", "b", "count"])
        sums = pairs.group_by(["a", "b"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        return sums.rename_columns({"count_sum": "count"})

    target_groups = group_by_chunk_pair(
        labelled_points.select("region", "node", "weight", *axes), "visited", "visiting"
    )
    return (
        group_by_chunk_pair(halo_points, "visiting", "visited")
        .cogroup(target_groups)
        .applyInArrow(count_tile_neighbours, "a long, b long, count long")
    )


def _emit_halo_points(
    regions: RegionTree,
    dominant: dict[int, int | None],
    radius: float,
    axes: Sequence[str],
    block: Block,
) -> Iterator[pa.RecordBatch]:
    for region, rows in regions.within_reach(block.x, radius):
        if region in dominant and len(
            rows := rows[block.node[rows] != dominant[region]]
        ):
            columns = [
                np.full(len(rows), region, np.int32),
                block.node[rows],
                *block.x[rows].T,
            ]
            yield pa.record_batch(columns, ["region", "node", *axes])


def _partition_by_tile(tiles: DataFrame, count: int, *key: str) -> GroupedData:
    """Repartition and group by tile.

    Tiles are compute-heavy for their size in bytes, so Spark must not coalesce the partitions by size.
    """
    num_partitions = max(
        min(get_shuffle_partitions(tiles.sparkSession), 2 * count),
        count // _TILES_PER_TASK,
        1,
    )
    return tiles.repartition(int(num_partitions), *key).groupBy(*key)


def _to_coordinate_matrix(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in axes])
