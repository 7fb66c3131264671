"""Exact grid-based DBSCAN for multiple radii and ``min_samples`` values at once.

Grid cells are sized so that all points in a cell are neighbours (Gan and Tao, 2015). A cell with enough points to
make them all core points is *dense* and is collapsed into a single graph node. Only the few points in sparse cells
need a neighbour search, so the cost stays linear in the row count even when more data only makes the clusters
denser. The number of neighbouring cells grows exponentially with the dimension, so the grid suits up to three
features. Above that, ``dbscan`` finds neighbours using the k-d regions from ``halos``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    struct,
)

from tallywick.functions.columns import double_array_literal, double_sql, quoted
from tallywick.models.halos import POINTS_PER_REGION, build_neighbour_graph
from tallywick.models.regions import find_neighbours
from tallywick.operators.components import connected_components
from tallywick.operators.joins import lookup_join
from tallywick.operators.ranking import with_competition_rank
from tallywick.session import checkpoint, run_concurrently, ship_package, stored

NOISE_LABEL = -1

# Approximate sample size per box for ambiguous box pairs, and slices per axis when the sample is inconclusive.
_TRIED_POINTS = 4_096
_SLICES = 4

_PATCHES_PER_RADIUS = 4
_MAX_GRID_DIMENSIONS = 3


@dataclass(frozen=True)
class DensityClusters:
    """Clustering results for every combination of ``radius`` and ``min_samples``.

    ``members`` has one row per point and radius, with its ``key``, its coordinates in ``axes`` and its ``node``.
    ``labels`` has one row per node and parameter combination, with ``is_core`` and ``label``: the minimum core point
    key in its cluster, or null for noise. A border point gets the minimum label among its core neighbours.
    """

    members: DataFrame
    labels: DataFrame
    axes: Sequence[str]

    def labelled_patches(self) -> DataFrame:
        """Aggregate each node's points into a few centroids with a ``weight`` (count) and ``spread`` (variance).

        Patches are labelled once per parameter combination, so each can be evaluated without replicating every point.
        """
        bin_cols = [
            expr(f"floor({_PATCHES_PER_RADIUS} * {axis} / radius) AS square_{axis}")
            for axis in self.axes
        ]
        patches = self.members.groupBy("radius", "node", *bin_cols).agg(
            count("*").alias("weight"),
            expr(" + ".join(f"var_pop({axis})" for axis in self.axes)).alias("spread"),
            *[avg(axis).alias(axis) for axis in self.axes],
        )
        labelled = patches.join(self.labels, ["radius", "node"])
        return labelled.select(
            "radius", "min_samples", "label", "weight", "spread", *self.axes
        )


def fit_density_clusters(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    radii: Sequence[float],
    min_samples: Sequence[int],
) -> DensityClusters:
    """Run DBSCAN for every combination of ``radii`` and ``min_samples``.

    A core point has at least ``min_samples`` points within the radius, including itself.
    """
    grid = _Grid(len(features))
    points = df.select(
        expr(f"{quoted(key)} AS key"),
        *[expr(f"double({quoted(name)}) AS x{i}") for i, name in enumerate(features)],
        explode(double_array_literal(radii)).alias("radius"),
    ).withColumns(grid.cell_columns())
    cells = checkpoint(
        points.groupBy(grid.cell).agg(
            F.min("key").alias("node"), *grid.box_aggregates()
        )
    )
    is_dense = col("size") >= max(min_samples)
    members = lookup_join(
        points, cells.select(*grid.cell, "node", is_dense.alias("dense")), grid.cell
    )
    assignments = members.selectExpr(
        "radius", "key", "if(dense, node, key) AS node", "dense", *grid.each("x{i}")
    )
    members = stored(assignments, "members").withColumns(grid.cell_columns())
    dense_cells = cells.where(is_dense)

    sparse_edges, dense_edges = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(_count_neighbours(members, grid)),
        lambda: _link_dense_nodes(members, dense_cells, grid),
    )
    neighbour_counts = sparse_edges.groupBy("radius", col("a").alias("node")).agg(
        F.sum("count").alias("neighbours")
    )
    nodes = neighbour_counts.union(dense_cells.select("radius", "node", "size"))
    edges = sparse_edges.select("radius", "a", "b").union(dense_edges)
    return DensityClusters(
        members, _label_nodes(nodes, edges, min_samples), grid.each("x{i}")
    )


def _label_nodes(
    nodes: DataFrame, edges: DataFrame, min_samples: Sequence[int]
) -> DataFrame:
    """Label core nodes by connected component, and other nodes by the minimum label of their core neighbours."""
    nodes = checkpoint(nodes.select("radius", "node", "neighbours"))
    for side in ("a", "b"):
        edges = lookup_join(
            edges, nodes.toDF("radius", side, f"{side}_neighbours"), ["radius", side]
        )
    edges = checkpoint(edges)
    param_cols = ["radius", "min_samples"]
    min_samples_col = explode(lit(list(min_samples))).alias("min_samples")
    nodes = nodes.select("*", min_samples_col).withColumn(
        "is_core", expr("neighbours >= min_samples")
    )
    edges_to_core = edges.select("*", min_samples_col).where(
        "a != b AND b_neighbours >= min_samples"
    )
    src_is_core = expr("a_neighbours >= min_samples")

    core_nodes = nodes.where("is_core").join(
        connected_components(edges_to_core.where(src_is_core), param_cols),
        [*param_cols, "node"],
        "left",
    )
    core_nodes = checkpoint(
        core_nodes.select(
            *param_cols, "node", "is_core", coalesce("component", "node").alias("label")
        )
    )

    candidate_labels = lookup_join(
        edges_to_core.where(~src_is_core),
        core_nodes.withColumnRenamed("node", "b"),
        [*param_cols, "b"],
    )
    border_labels = candidate_labels.groupBy(*param_cols, col("a").alias("node")).agg(
        F.min("label").alias("label")
    )
    non_core_nodes = nodes.where("NOT is_core").join(
        border_labels, [*param_cols, "node"], "left"
    )
    return checkpoint(core_nodes.union(non_core_nodes.select(core_nodes.columns)))


def dbscan(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    radius: float,
    min_samples: int,
    region_points: int = POINTS_PER_REGION,
) -> DataFrame:
    """Run DBSCAN and return each row's ``key``, ``cluster`` and ``is_core``.

    Clusters are numbered from 0 in order of their minimum core point key; noise is -1. With more than three features,
    the data is partitioned into regions of about ``region_points`` points, which does not affect the result.
    """
    if len(features) > _MAX_GRID_DIMENSIONS:
        graph = build_neighbour_graph(
            df, features, key, radius, min_samples, region_points
        )
        members, nodes, edges = (
            graph_df.withColumn("radius", lit(float(radius))) for graph_df in graph
        )
        result = DensityClusters(
            members,
            _label_nodes(nodes, edges, [min_samples]),
            _Grid(len(features)).each("x{i}"),
        )
    else:
        result = fit_density_clusters(df, features, key, [radius], [min_samples])
    distinct_labels = result.labels.where("is_core AND node = label").select("label")
    ranked = lookup_join(
        result.labels,
        with_competition_rank(distinct_labels, ["label"], "place"),
        ["label"],
        "left",
    )
    clusters = ranked.select(
        "node", coalesce(col("place") - 1, lit(NOISE_LABEL)).alias("cluster"), "is_core"
    )
    return lookup_join(result.members, clusters, ["node"]).select(
        col("key").alias(key), "cluster", "is_core"
    )


@dataclass(frozen=True)
class _Grid:
    """Expression builder for points (``x<i>``), cells (``cell<i>``) and bounding boxes (``low<i>``, ``high<i>``)."""

    width: int

    def each(self, template: str) -> list[str]:
        return [template.format(i=i) for i in range(self.width)]

    @property
    def cell(self) -> list[str]:
        return ["radius", *self.each("cell{i}")]

    def cell_columns(self) -> dict[str, Column]:
        side_ratio = double_sql((1 - 1e-9) / math.sqrt(self.width))
        return {
            f"cell{i}": expr(f"floor(x{i} / (radius * {side_ratio}))")
            for i in range(self.width)
        }

    def moved_to_neighbours(self, df: DataFrame, one_way: bool = False) -> DataFrame:
        """Replicate each row to every cell that could contain a neighbour.

        With ``one_way``, skip the row's own cell and use only one of each pair of opposite offsets.
        """
        max_offset = 1 + math.isqrt(self.width)
        offsets = [
            f"array({', '.join(map(str, offset))})"
            for offset in product(range(-max_offset, max_offset + 1), repeat=self.width)
            if sum(max(abs(delta) - 1, 0) ** 2 for delta in offset) <= self.width
            and (not one_way or offset > (0,) * self.width)
        ]
        exploded = df.withColumn(
            "offset", expr(f"explode(array({', '.join(offsets)}))")
        )
        shifted_cols = {
            f"cell{i}": expr(f"cell{i} + offset[{i}]") for i in range(self.width)
        }
        return exploded.withColumns(shifted_cols).drop("offset")

    def box_aggregates(self) -> list[Column]:
        bounds = [*self.each("min(x{i}) AS low{i}"), *self.each("max(x{i}) AS high{i}")]
        return [count("*").alias("size"), *map(expr, bounds)]

    def box(self) -> Column:
        return struct("node", "size", *self.each("low{i}"), *self.each("high{i}"))

    def within(self, deltas: Sequence[str]) -> str:
        return f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)}) <= radius"

    def may_touch(self) -> str:
        """Return a SQL predicate for whether bounding boxes ``a`` and ``b`` are within the radius of each other."""
        return self.within(
            self.each("greatest(a.low{i} - b.high{i}, b.low{i} - a.high{i}, 0D)")
        )

    def must_touch(self) -> str:
        """Return a SQL predicate for whether boxes ``a`` and ``b`` are guaranteed to have neighbouring points.

        Relies on a minimum bounding box having a point on every face.
        """
        max_dists = self.each("greatest(a.high{i} - b.low{i}, b.high{i} - a.low{i})")
        face_dists = self.each(
            "least(abs(a.high{i} - b.low{i}), abs(b.high{i} - a.low{i}))"
        )
        return " OR ".join(
            self.within([*max_dists[:i], face_dists[i], *max_dists[i + 1 :]])
            for i in range(self.width)
        )

    def touch(self, a: np.ndarray | None, b: np.ndarray | None, radius: float) -> bool:
        """Return whether any point in ``a`` is within ``radius`` of one in ``b``. Both are flat coordinate arrays."""
        if a is None or b is None:
            return False
        batches = find_neighbours(
            a.reshape(-1, self.width), b.reshape(-1, self.width), radius
        )
        return any(neighbour_mask.any() for *_, neighbour_mask in batches)


def _count_neighbours(members: DataFrame, grid: _Grid) -> DataFrame:
    """For each sparse point ``a`` and node ``b``, count the points of ``b`` within the radius of ``a``."""
    sparse_points = members.where("NOT dense").selectExpr(
        *grid.cell, "node AS a", *grid.each("x{i} AS from{i}")
    )
    candidates = lookup_join(
        members, grid.moved_to_neighbours(sparse_points), grid.cell
    )
    return (
        candidates.where(grid.within(grid.each("x{i} - from{i}")))
        .groupBy("radius", "a", col("node").alias("b"))
        .count()
    )


def _link_dense_nodes(
    members: DataFrame, dense_cells: DataFrame, grid: _Grid
) -> DataFrame:
    """Build edges between dense nodes that give the same connected components as the full neighbour graph.

    Bounding box checks resolve most pairs. The rest are compared point by point, using all points for small boxes and
    a sample for large ones. A sample can confirm an edge but not rule it out, so unresolved boxes are subdivided.
    """
    ship_package()

    def has_neighbours(a: pa.Array, b: pa.Array, radii: pa.Array) -> pa.Array:
        return pa.array(
            map(
                grid.touch,
                *(arr.to_numpy(zero_copy_only=False) for arr in (a, b, radii)),
            ),
            pa.bool_(),
        )

    left = grid.moved_to_neighbours(
        dense_cells.select(*grid.cell, grid.box().alias("a")), one_way=True
    )
    pairs = left.join(
        dense_cells.select(*grid.cell, grid.box().alias("b")), grid.cell
    ).select("radius", "a", "b")
    edge_dfs = []
    edge_cols = ["radius", "a_node", "b_node"]
    points = members.select("radius", "node", "key", *grid.each("x{i}"))
    while True:
        candidates = checkpoint(
            pairs.where(grid.may_touch()).selectExpr(
                "*", "a.node AS a_node", "b.node AS b_node"
            )
        )
        ambiguous = candidates.where(f"NOT ({grid.must_touch()})")
        sampled = _filter_points_in_boxes(points, ambiguous, grid).where(
            f"pmod(xxhash64(key), ceil(parent.size / {_TRIED_POINTS})) = 0"
        )
        coordinates = flatten(collect_list(array(grid.each("x{i}"))))
        sampled = (
            sampled.groupBy("radius", "parent").agg(coordinates).hint("shuffle_hash")
        )
        for side in ("a", "b"):
            ambiguous = ambiguous.join(
                sampled.toDF("radius", side, f"{side}_points"), ["radius", side], "left"
            )
        is_adjacent = arrow_udf(has_neighbours, "boolean")(
            "a_points", "b_points", "radius"
        )
        checked = checkpoint(
            ambiguous.select(*edge_cols, "a", "b", is_adjacent.alias("touches"))
        )
        edge_dfs.append(
            candidates.where(grid.must_touch())
            .select(edge_cols)
            .union(checked.where("touches").select(edge_cols))
        )
        unresolved = checked.where(
            f"NOT touches AND greatest(a.size, b.size) > {_TRIED_POINTS}"
        )
        edges = reduce(DataFrame.union, edge_dfs).distinct()
        if (
            unresolved.isEmpty()
            or (
                unresolved := checkpoint(_filter_unconnected_pairs(unresolved, edges))
            ).isEmpty()
        ):
            return edges.toDF("radius", "a", "b")
        box_points = checkpoint(_filter_points_in_boxes(points, unresolved, grid))
        slice_exprs = grid.each(
            f"floor({_SLICES - 1e-9}D * try_divide(x{{i}} - parent.low{{i}}, parent.high{{i}} - parent.low{{i}}))"
        )
        sub_boxes = box_points.groupBy(
            "radius", "node", "parent", *map(expr, slice_exprs)
        ).agg(*grid.box_aggregates())
        sub_boxes = sub_boxes.select("radius", "parent", grid.box())
        points = box_points.drop("parent")
        pairs = unresolved.select(
            "radius", col("a").alias("a_parent"), col("b").alias("b_parent")
        )
        for side in ("a", "b"):
            pairs = pairs.join(
                sub_boxes.toDF("radius", f"{side}_parent", side),
                ["radius", f"{side}_parent"],
            )
        pairs = pairs.select("radius", "a", "b")


def _filter_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the box pairs whose nodes are not connected within two hops. Low node degree keeps the self-join small."""
    adjacency = edges.selectExpr(
        "radius",
        "stack(3, a_node, a_node, a_node, b_node, b_node, a_node) AS (via, node)",
    )
    join_sides = [
        adjacency.distinct().toDF("radius", "via", node_col)
        for node_col in ("a_node", "b_node")
    ]
    connected = (
        join_sides[0]
        .join(join_sides[1], ["radius", "via"])
        .select(edges.columns)
        .distinct()
    )
    # The join key can be skewed: one node pair may have very many box pairs, so avoid shuffling them into one task.
    flagged = lookup_join(
        pairs, connected.withColumn("connected", lit(True)), edges.columns, "left"
    )
    return flagged.where("connected IS NULL")


def _filter_points_in_boxes(
    points: DataFrame, pairs: DataFrame, grid: _Grid
) -> DataFrame:
    """Return the points inside any bounding box in ``pairs``, with that box in the ``parent`` column."""
    boxes = pairs.selectExpr("radius", "explode(array(a, b)) AS parent").distinct()
    joined = lookup_join(
        points, boxes.withColumn("node", col("parent.node")), ["radius", "node"]
    )
    return joined.where(
        " AND ".join(grid.each("x{i} BETWEEN parent.low{i} AND parent.high{i}"))
    )
