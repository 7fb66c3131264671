"""Connected components of many graphs at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tallywick.operators.joins import lookup_join
from tallywick.session import checkpoint, ship_package

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, by: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest connected node ID.

    Each ``by`` group is a separate graph. While any graph has more than ``edges_per_task`` edges, every node is
    contracted into its minimum-hash neighbour, which shrinks the graph by a constant fraction per round (Bögeholz,
    Brand and Todor, 2020). Each contracted graph is then solved in a single task.
    """
    ship_package()
    edges = checkpoint(edges.select(*by, "a", "b"))
    assignments = None
    for seed in count():
        if (
            edges.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        ) <= edges_per_task:
            break
        adjacency = edges.selectExpr(
            *by, "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_hash_neighbour = min_by(
            "neighbour", xxhash64(lit(seed), "neighbour")
        ).alias("merged")
        mapping = checkpoint(adjacency.groupBy(*by, "node").agg(min_hash_neighbour))
        assignments = (
            mapping
            if assignments is None
            else checkpoint(_relabel_nodes(assignments, "merged", mapping, by))
        )
        contracted = _relabel_nodes(
            checkpoint(_relabel_nodes(edges, "a", mapping, by)), "b", mapping, by
        ).where("a != b")
        edges = checkpoint(
            contracted.selectExpr(
                *by, "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    def label_components(graph: pa.Table) -> pa.Table:
        nodes, component_ids = local_connected_components(
            graph["a"].to_numpy(), graph["b"].to_numpy()
        )
        keys = graph.select(by).take(np.zeros(len(nodes), dtype=np.int64))
        return keys.append_column("node", pa.array(nodes)).append_column(
            "merged", pa.array(component_ids)
        )

    schema = edges.toDF(*by, "node", "merged").schema.toNullable()
    components = edges.groupBy(*by).applyInArrow(label_components, schema)
    if assignments is None:
        return components.withColumnRenamed("merged", "component")
    assignments = checkpoint(_relabel_nodes(assignments, "merged", components, by))
    component_ids = assignments.groupBy(*by, "merged").agg(
        F.min("node").alias("component")
    )
    return lookup_join(assignments, component_ids, [*by, "merged"]).drop("merged")


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, leaving unmapped nodes unchanged."""
    lookup_df = mapping.withColumnsRenamed({"merged": "_target", "node": column})
    joined_df = lookup_join(df, lookup_df, [*by, column], "left")
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node ID in each node's component.

    Uses vectorised union-find: link the larger root of each edge to the smaller one and compress paths, until no
    edge connects two different trees.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]
