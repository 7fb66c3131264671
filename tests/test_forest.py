"""Test fully grown random forests, verifying each node by routing the bootstrap sample through the split rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from tallywick.models import cart
from tallywick.models.cart import RankedRows
from tallywick.models.forest import ForestSettings, cross_validate_forests, fit_forest
from tallywick.models.row_codes import RowCodec
from tallywick.models.trees import bootstrap
from tallywick.operators.blocks import Block
from tallywick.operators.joins import BROADCAST_CONFIG_KEY
from tallywick.session import session_settings
from tests import brute_force as slow
from tests.tables import make_df_from_columns, frame, load, report

FEATURE_NAMES = ["a", "b", "constant", "rare"]


def walk(nodes: pd.DataFrame, x: np.ndarray):
    """Yield each node of a tree with its depth and the indices of the rows that reach it."""
    nodes_by_id = {node.node: node for node in nodes.itertuples()}
    stack = [(0, 0, np.arange(len(x)))]
    while stack:
        node_id, depth, indices = stack.pop()
        yield (node := nodes_by_id.pop(node_id)), depth, indices
        if not pd.isna(node.feature):
            left_mask = x[indices, int(node.feature)] <= node.threshold
            stack += [
                (int(node.left_node), depth + 1, indices[left_mask]),
                (int(node.right_node), depth + 1, indices[~left_mask]),
            ]
    assert not nodes_by_id


def assert_fully_grown(
    nodes: pd.DataFrame, x: np.ndarray, y: np.ndarray, max_depth: float = math.inf
) -> int:
    depths = []
    for node, depth, indices in walk(nodes, x):
        assert (
            len(indices)
            and [node.negatives, node.positives]
            == np.bincount(y[indices], minlength=2).tolist()
        )
        assert pd.isna(node.feature) == (
            depth == max_depth
            or not np.ptp(y[indices])
            or not np.ptp(x[indices], axis=0).any()
        )
        depths.append(depth)
    return max(depths)


def predict_forest_probability(nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))
    for node, _, indices in (
        step for _, tree in nodes.groupby("tree") for step in walk(tree, x)
    ):
        total[indices] += (
            pd.isna(node.feature) * node.positives / (node.negatives + node.positives)
        )
    return total / nodes.tree.nunique()


def gini_cost(y: np.ndarray, left_mask: np.ndarray) -> float:
    return sum(
        len(labels) * labels.mean() * (1 - labels.mean())
        for labels in (y[left_mask], y[~left_mask])
    )


@given(st.integers(0, 2**32), st.integers(1, 60), st.integers(1, 4))
@settings(deadline=None, database=None)
def test_subtree_is_fully_grown_with_optimal_splits(seed, num_rows, features_per_split):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.normal(size=num_rows).round(1),
            *rng.integers(0, [[3], [2], [1]], (3, num_rows)),
        ]
    )
    x[:, 2] = np.where(x[:, 2], np.nextafter(1.0, 0), 1.0)
    y, sample_weights = rng.integers(2, size=num_rows), np.append(
        1, rng.poisson(1, num_rows - 1)
    )
    tree = RankedRows(x, y).grow(sample_weights, features_per_split, math.inf, seed)
    nodes, x, y = (
        tree.to_nodes(0, np.arange(len(tree.left))).to_pandas(),
        x.repeat(sample_weights, axis=0),
        y.repeat(sample_weights),
    )
    assert_fully_grown(nodes, x, y)
    for node, _, indices in walk(nodes, x):
        if not pd.isna(node.feature):
            split_column = x[indices, int(node.feature)]
            candidate_columns = (
                x[indices].T if features_per_split == 4 else [split_column]
            )
            best_cost = min(
                gini_cost(y[indices], column <= threshold)
                for column in candidate_columns
                for threshold in np.unique(column)[:-1]
            )
            assert gini_cost(
                y[indices], split_column <= node.threshold
            ) == pytest.approx(best_cost)


def test_evaluates_splits_only_at_label_boundaries(monkeypatch):
    call_sizes = []
    original_gini_cost = cart._gini_cost
    monkeypatch.setattr(
        cart,
        "_gini_cost",
        lambda counts: call_sizes.append(len(counts)) or original_gini_cost(counts),
    )
    x = np.arange(5_000.0)[:, None]
    tree = RankedRows(x, (x[:, 0] >= 1_200).astype(int)).grow(
        np.ones(len(x), int), 1, math.inf, 0
    )
    assert tree.threshold[0] == 1_199.5 and call_sizes == [1, 1]


def test_leaves_are_pure_with_high_cardinality_and_large_sample_weights():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40_000, 2))
    y = rng.integers(2, size=40_000)
    sample_weights = rng.integers(1, 48, 40_000)
    tree = RankedRows(x, y).grow(sample_weights, 1, math.inf, 0)
    assert (tree.votes(x) == y * cart.VOTE_SCALE).all()
    is_leaf = tree.feature == cart.LEAF
    assert (
        np.bincount(tree.route(x), sample_weights) == tree.counts.sum(axis=0) * is_leaf
    ).all()


@pytest.fixture(scope="module")
def awkward(spark):
    """Skewed data: a third of the rows have mixed labels and identical features, except a few that differ within one bin."""
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(2_400, 2)), np.ones(2_400), np.zeros(2_400)])
    x[::3, :2], x[:18:3, 3], x[1, 3] = 0.5, -1, -2
    y = (rng.random(2_400) < slow.sigmoid(4 * x[:, 0] * x[:, 1])).astype(int)
    keys = np.arange(2_400)
    return (
        x,
        y,
        make_df_from_columns(
            spark, key=keys, y=y, fold=keys % 2, **dict(zip(FEATURE_NAMES, x.T))
        ).coalesce(2),
    )


def test_max_depth_applies_across_top_levels_and_subtrees(awkward):
    x, y, df = awkward
    nodes = frame(
        fit_forest(
            df,
            FEATURE_NAMES,
            "y",
            "key",
            ForestSettings(1, 4, max_depth=3),
            task_rows=1_500,
        ).nodes
    )
    sample_weights = bootstrap(1.0, 42, 0)(Block(key=np.arange(len(x))))
    assert (
        assert_fully_grown(
            nodes,
            x.repeat(sample_weights, axis=0),
            y.repeat(sample_weights),
            max_depth=3,
        )
        == 3
    )


@pytest.mark.parametrize(("task_rows", "allowed"), [(10_000, 1e-12), (1_000, 0.04)])
def test_batched_cross_validation_matches_separately_fitted_forests(
    awkward, task_rows, allowed
):
    x, y, df = awkward
    trials = [(ForestSettings(20, 2, 0.9), fold) for fold in (0, 1)]
    accuracies = cross_validate_forests(
        df, FEATURE_NAMES, "y", "key", trials, [20, 7], task_rows
    )
    nodes = frame(
        fit_forest(df.where("fold = 0"), FEATURE_NAMES, "y", "key", trials[1][0]).nodes
    )
    expected = [
        (
            (predict_forest_probability(nodes[nodes.tree < num_trees], x[1::2]) > 0.5)
            == y[1::2]
        ).mean()
        for num_trees in (20, 7)
    ]
    assert_allclose(accuracies[1], expected, atol=allowed)


def test_row_codec_is_compact_and_lossless():
    rng = np.random.default_rng(2)
    low_cardinality = rng.integers(0, [1, 2, 200, 1_000], (70_000, 4)) / 7
    for x, row_bytes in (
        (low_cardinality, 3),
        (
            np.column_stack(
                [low_cardinality, rng.normal(size=70_000), low_cardinality]
            ),
            19,
        ),
    ):
        codec = RowCodec.of(x[:30_000]) + RowCodec.of(x[30_000:])
        assert (
            codec.dtype.itemsize == row_bytes
            and (codec.decode(codec.encode(x)) == x).all()
        )


def test_shuffle_scoring_handles_multiple_batches_and_all_invalid_rows(spark, awkward):
    forest = fit_forest(awkward[2], FEATURE_NAMES, "y", "key", ForestSettings(3, 3))
    df = spark.range(70_000, numPartitions=1).selectExpr(
        "id", "sin(id) AS a", "cos(id % 99) AS b"
    )
    df = df.withColumns({"constant": lit(1.0), "rare": lit(0.0)})
    broadcast_scores = frame(forest.score(df, FEATURE_NAMES), "id")
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "0"}):
        assert frame(forest.score(df, FEATURE_NAMES), "id")[
            broadcast_scores.columns
        ].equals(broadcast_scores)
        invalid_df = forest.score(
            df.where("id < 3").withColumn("a", lit(math.nan)), FEATURE_NAMES
        )
        assert [row.probability for row in invalid_df.collect()] == [None] * 3


def test_rejects_invalid_labels_and_settings(awkward):
    with pytest.raises(ValueError, match="labels must be 0 or 1"):
        fit_forest(awkward[2], FEATURE_NAMES, "key", "key", ForestSettings())
    with pytest.raises(ValueError, match="features per split"):
        ForestSettings(features_per_split=5).plans(4)
