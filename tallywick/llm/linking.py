"""Cluster similar members within groups of any size without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallywick.llm.frames import map_rows
from tallywick.operators.joins import lookup_join, salted_join
from tallywick.session import checkpoint, get_shuffle_partitions, stored

# Takes a tile's payloads and returns a function that filters candidate indices to those matching a given index.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_MEMBERS = 1024
_MAX_BLOCK_BYTES = 8 << 20
_MEMBERS_PER_ANCHOR = 64
_SMALL_GROUP_BLOCKS = 2


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    block_members: int = BLOCK_MEMBERS,
    link_diverse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as an all-pairs comparison within each group.

    ``members`` has the columns ``group``, ``node`` and ``payload``. Members are compared in tiles of bounded size,
    and each tile emits at most one edge per member. A group that fits in one block is a single tile.

    A larger group is hash-partitioned into blocks, and a sample of its members (the anchors) is replicated to every
    block. Members linked to the dominant anchor are already connected, so a huge group of near-duplicates takes
    linear time. Only the remaining members are compared with all blocks of the group, at a cost of their count times
    the group size. If they fill more than two blocks and ``link_diverse`` is given, the group's members are passed
    to it instead and its edges are returned. A node whose id equals its group id is always an anchor.
    """
    block_fraction = greatest(
        lit(1 / block_members), octet_length("payload") / _MAX_BLOCK_BYTES
    )
    members = stored(members, "members")
    large_groups = stored(
        members.groupBy("group")
        .agg(ceil(F.sum(block_fraction)).alias("blocks"))
        .where("blocks > 1"),
        "crowded",
    )
    if large_groups.isEmpty():
        return _link_tiles(members.withColumn("tile", lit(0)), matcher).select(
            "node", "root"
        )

    assigned_block = _assign_block("blocks")
    is_anchor = expr(
        f"node = group OR pmod(hash(node), blocks * {_MEMBERS_PER_ANCHOR}) = 0"
    )
    tiles = when(is_anchor, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(assigned_block)
    )
    tiled_members = (
        lookup_join(members, large_groups, ["group"], "left")
        .fillna({"blocks": 1})
        .withColumn("tile", explode(tiles))
    )
    keep_for_second_pass = (col("blocks") > 1) & (col("tile") == assigned_block)
    first_pass = stored(
        _link_tiles(tiled_members, matcher, first=is_anchor, keep=keep_for_second_pass),
        "edges",
    )

    candidates = first_pass.where("payload IS NOT NULL")
    root_loads = candidates.groupBy("group", "root").agg(
        F.sum(block_fraction).alias("load")
    )
    layout = root_loads.groupBy("group").agg(
        max_by("root", struct("load", "root")).alias("popular"),
        ceil(F.sum("load") - F.max("load")).alias("loose_blocks"),
        ceil(F.max("load")).alias("settled_blocks"),
    )
    layout = checkpoint(layout.where("loose_blocks > 0"))
    is_diverse = col("loose_blocks") > _SMALL_GROUP_BLOCKS
    candidates = lookup_join(candidates, layout, ["group"])
    edges = first_pass.select("node", "root")
    if link_diverse and layout.where(is_diverse).count():
        candidates, edges = candidates.where(~is_diverse), edges.union(
            link_diverse(candidates.where(is_diverse))
        )
    return edges.union(
        _link_tiles(_build_block_pairs(candidates), matcher).select("node", "root")
    )


def link_all(crowd: DataFrame) -> DataFrame:
    """Connect entire groups without comparing members. Use as ``link_diverse`` when edges are only candidates."""
    return crowd.selectExpr("node", "popular AS root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each iteration links a node's smaller neighbours to the smallest of them and shortcuts the node to its grandparent
    (Liu and Tarjan, 2019). Only aggregations and joins are used, so no task holds an entire component.
    """
    edges = edges.where("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while not _is_star_forest(edges := stored(edges.distinct(), "edges")):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_ancestors = salted_join(
            edges, parents.toDF("root", "grandparent"), ["root"], "left"
        ).join(parents, "node")
        edges = with_ancestors.selectExpr(
            "if(root = parent, node, root) AS node",
            "if(root = parent, coalesce(grandparent, parent), parent) AS root",
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(has_root) AND count(*) > 1 AS is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("node"), col(count))


def _build_block_pairs(crowd: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are already linked to the dominant anchor."""
    is_connected = col("root") == col("popular")
    block = when(is_connected, col("loose_blocks") + _assign_block("settled_blocks"))
    num_candidate_blocks = col("loose_blocks") + when(is_connected, 0).otherwise(
        col("settled_blocks")
    )
    return (
        crowd.withColumn("block", block.otherwise(_assign_block("loose_blocks")))
        .withColumn("other", explode(sequence(lit(0), num_candidate_blocks - 1)))
        .where("other != block")
        .withColumn(
            "tile",
            expr(
                "least(block, other) * (loose_blocks + settled_blocks) + greatest(block, other)"
            ),
        )
    )


def _link_tiles(
    members: DataFrame,
    matcher: Matcher,
    first: Column | bool = False,
    keep: Column | bool = False,
) -> DataFrame:
    """Link each member to the smallest connected node in its tile, preferring nodes flagged by ``first``.

    Members flagged by ``keep`` are always returned with their payload, even if they are their own root.
    """

    def link_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _), tile in groupby(rows, itemgetter(0, 1)):
            _, _, nodes, payloads, keep_flags = zip(*tile)
            for member, root in enumerate(_find_component_roots(matcher, payloads)):
                if keep_flags[member] or root != member:
                    yield group, nodes[member], nodes[root], (
                        payloads[member] if keep_flags[member] else None
                    )

    # Use a fixed partition count because tiles take far longer to process than Spark would estimate from their size.
    tiles = members.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("group", "tile", ~lit(first), "node")
    rows = sorted_tiles.select(
        "group", "tile", "node", "payload", lit(keep).alias("keep")
    )
    return map_rows(
        rows, link_partition, "group long, node long, root long, payload binary"
    )


def _find_component_roots(matcher: Matcher, payloads: Sequence[bytes]) -> list[int]:
    """Return the first index in each member's component. Visited members are never candidates again."""
    find_matches = matcher(payloads)
    roots = np.full(len(payloads), -1)
    for root in range(len(payloads)):
        if roots[root] < 0:
            roots[root], frontier = root, [root]
            while frontier and len(unvisited := np.flatnonzero(roots < 0)):
                matches = find_matches(frontier.pop(), unvisited)
                roots[matches] = root
                frontier.extend(matches)
    return roots.tolist()
