"""Tests for model fitting on small synthetic data, including code paths normally reached only by very large inputs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, lit

from tallywick.models import silhouette
from tallywick.models.boosting import (
    BoostingParams,
    BoostingStage,
    fit_boosted_trees,
    with_cutoffs,
)
from tallywick.models.density import dbscan
from tallywick.models.descent import (
    GradientDescentSettings,
    DivergenceError,
    fit_linear_gd,
    fit_logistic_gd,
)
from tallywick.models.kmeans import fit_kmeans
from tallywick.models.linear import Scaling
from tallywick.models.logistic import (
    fit_logistic,
    log_loss_terms,
    build_logistic_problem,
)
from tallywick.models.newton import ConvergenceError, minimise
from tallywick.models.regression import elastic_net, fit_least_squares
from tallywick.models.svm import (
    Kernel,
    KernelFeatures,
    SvmSettings,
    fit_svm_models,
    hinge_terms,
)
from tallywick.models.trees import Binning, TreeSettings, bootstrap, fit_trees
from tallywick.models.voting import BaggingSettings, fit_adaboost, fit_bagged
from tallywick.operators import blocks as blocks_module
from tallywick.operators.blocks import Block, Blocks
from tallywick.operators.components import connected_components
from tallywick.operators.moments import Moments, leave_one_out_moments, compute_moments
from tests import brute_force as slow
from tests.tables import make_df_from_columns, frame

FEATURE_NAMES = ["a", "b", "c"]
RANDOM = np.random.default_rng(11)
X = RANDOM.normal(size=(900, 3)) * [1, 2, 0.5]
Y = (
    RANDOM.random(len(X)) < slow.sigmoid(2 * X[:, 0] - X[:, 1] * X[:, 2] - 0.5)
).astype(int)
KEYS = np.arange(len(X))


def table(spark, x=X, y=Y):
    return make_df_from_columns(
        spark, key=np.arange(len(x)), y=y[: len(x)], **dict(zip(FEATURE_NAMES, x.T))
    )


@pytest.fixture(scope="module")
def blocks(spark):
    with Blocks(table(spark).coalesce(2), FEATURE_NAMES, key="key", y="y") as dataset:
        yield dataset


@pytest.fixture(scope="module")
def binned(spark):
    binning = Binning.fit(table(spark), FEATURE_NAMES, bins=8)
    with binning.blocks(
        table(spark).coalesce(2), FEATURE_NAMES, key="key", y="y"
    ) as dataset:
        yield dataset, binning


def test_tree_aggregation_of_moments_preserves_precision(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "_MERGE_FAN_IN", 3)
    x = X * [1, 1, 0] + [1e9, 0, 0.1]
    moments = compute_moments(table(spark, x).repartition(11), FEATURE_NAMES)
    assert moments.count == len(x) and not moments.scatter[2].any()
    assert_allclose(moments.covariance, np.cov(x.T, bias=True), atol=1e-7)


@given(st.lists(st.integers(0, 60), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_leave_one_out_moments_match_remaining_folds(split_indices):
    folds = np.split(X[:60], sorted(split_indices))
    for i, actual in enumerate(
        leave_one_out_moments([Moments.of(fold) for fold in folds])
    ):
        assert_allclose(
            actual.scatter,
            Moments.of(np.vstack(folds[:i] + folds[i + 1 :])).scatter,
            atol=1e-10,
        )


@given(st.integers(0, 10**6), st.floats(1e-4, 3), st.sampled_from([0.1, 0.5, 1.0]))
@settings(deadline=None, database=None)
def test_elastic_net_satisfies_kkt_conditions_on_collinear_features(
    seed, alpha, l1_ratio
):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(40, 3)) * [1, 30, 0.1]
    x = np.column_stack(
        [
            base,
            base[:, 0] + rng.normal(size=40) * 1e-3,
            base[:, 0] + base[:, 2],
            np.ones(40),
        ]
    )
    y = x @ rng.normal(size=6) + rng.normal(size=40)
    model = elastic_net(Moments.of(np.column_stack([x, y])), alpha, l1_ratio)
    neg_grad = (
        x.T @ (y - x @ model.weights - model.bias) / len(y)
        - alpha * (1 - l1_ratio) * model.weights
    )
    assert (np.abs(neg_grad) <= alpha * l1_ratio + 1e-7).all()
    assert_allclose(
        neg_grad[model.weights != 0],
        alpha * l1_ratio * np.sign(model.weights[model.weights != 0]),
        atol=1e-7,
    )


def test_least_squares_distributes_weight_across_collinear_features():
    x = X[:, 0]
    model = fit_least_squares(
        Moments.of(np.column_stack([x, 2 * x, np.full(len(x), 7.0), 5 * x + 3]))
    )
    assert_allclose([*model.weights, model.bias], [1, 2, 0, 3], atol=1e-10)


def test_linear_gradient_descent_converges_or_raises_divergence_error():
    moments = Moments.of(np.column_stack([X[:, 0] + 1, 3 * X[:, 0] + 8]))
    model, losses = fit_linear_gd(
        moments, Scaling.identity(1), GradientDescentSettings(0.1, 5_000, 1e-16)
    )
    assert (model.weights[0], model.bias) == pytest.approx((3, 5)) and losses == sorted(
        losses, reverse=True
    )
    assert (
        fit_linear_gd(
            moments,
            Scaling.identity(1),
            GradientDescentSettings(0.1, 50, 0, intercept=False),
        )[0].bias
        == 0
    )
    with pytest.raises(DivergenceError):
        fit_linear_gd(
            moments, Scaling.identity(1), GradientDescentSettings(5.0, 5_000, 0)
        )


@pytest.mark.parametrize("batches", [1, 3])
def test_look_ahead_matches_one_pass_per_step(blocks, batches):
    params = GradientDescentSettings(
        rate=2.0, epochs=5, tolerance=0, penalty=3.0, clip=0.1
    )
    history, baseline = (
        fit_logistic_gd(blocks, Scaling.identity(3), params, batches, look_ahead=n)
        for n in (64, 1)
    )
    assert_allclose(
        [epoch[:-1] for epoch in history],
        [epoch[:-1] for epoch in baseline],
        rtol=1e-10,
    )
    assert_allclose(history[-1].model.weights, baseline[-1].model.weights, rtol=1e-10)
    assert history[0].grad_norm == pytest.approx(0.1)


@pytest.mark.parametrize(
    "terms", [log_loss_terms, partial(hinge_terms, 0.1)], ids=["log loss", "hinge"]
)
def test_gradients_and_hessians_agree_with_finite_differences(terms):
    evaluate = partial(terms, slow.add_intercept_column(X), Y, KEYS % 3)
    coefs = np.array([0.3, -1.0, 2.0, 0.5])
    deltas = 1e-6 * np.eye(4)
    for order in (0, 1):
        finite_diffs = [
            (evaluate(coefs + delta)[order] - evaluate(coefs - delta)[order]) / 2e-6
            for delta in deltas
        ]
        assert_allclose(evaluate(coefs)[order + 1], finite_diffs, rtol=1e-5)


def test_blocks_remain_readable_after_cache_clear_and_source_loss(spark, tmp_path):
    table(spark).write.parquet(f"{tmp_path}/rows")
    with Blocks(
        spark.read.parquet(f"{tmp_path}/rows"), FEATURE_NAMES, y="y"
    ) as dataset:
        dataset.accumulate("twice", lambda x: 3 * x)
        dataset.accumulate("twice", lambda x: -x)
        spark.catalog.clearCache()
        for path in tmp_path.glob("rows/*.parquet"):
            path.write_bytes(b"")
        assert dataset.reduce(lambda block: block.y @ block.twice) == pytest.approx(
            2 * Y @ X
        )


def test_fit_logistic_rejects_invalid_rows_and_handles_separable_data(spark):
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        fit_logistic(table(spark, y=Y * 2), FEATURE_NAMES, "y")
    with pytest.raises(Exception, match="must not be null, NaN or infinite"):
        fit_logistic(
            table(spark).withColumn("a", expr("nullif(key, 5)")), FEATURE_NAMES, "y"
        )
    separable = (X[:, 0] > 0).astype(int)
    model = fit_logistic(table(spark, y=separable), FEATURE_NAMES, "y")
    assert_allclose(
        [*model.raw_weights, model.raw_bias], slow.logistic(X, separable), atol=1e-8
    )


def test_newton_solver_matches_mllib(spark):
    df = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform(
        table(spark).coalesce(1)
    )
    model = LogisticRegression(
        labelCol="y", standardization=False, tol=1e-10, regParam=1 / len(X)
    ).fit(df)
    assert_allclose(
        fit_logistic(df, FEATURE_NAMES, "y").raw_weights, model.coefficients, atol=1e-4
    )


def test_exceeding_max_passes_raises_convergence_error(blocks):
    with pytest.raises(ConvergenceError):
        minimise(blocks, [build_logistic_problem(Scaling.identity(3))], max_passes=2)
    with pytest.raises(ConvergenceError):
        fit_kmeans(blocks, [5], tolerance=1e-12, max_passes=1)


def best_split_cost(bins, y, impurity) -> float:
    splits = [
        (column <= cut, column > cut)
        for column in bins.T
        for cut in np.unique(column)[:-1]
    ]
    return min(impurity(y[left]) + impurity(y[right]) for left, right in splits)


def gini(y) -> float:
    return len(y) * 2 * y.mean() * (1 - y.mean())


def entropy(y) -> float:
    return -sum(count * np.log(count / len(y)) for count in np.bincount(y) if count)


def test_every_tree_split_minimises_impurity(binned):
    dataset, binning = binned
    bins = binning.apply(X)
    trees = fit_trees(dataset, binning, [TreeSettings(4), TreeSettings(3, "entropy")])
    assert [tree.depth for tree in trees] == [4, 3]
    for tree, impurity in zip(trees, (gini, entropy)):
        for level, node in (
            (level, node)
            for level in range(tree.depth + 1)
            for node in set(tree.route(bins, level))
        ):
            in_node = tree.route(bins, level) == node
            assert tree.value[node] == pytest.approx(Y[in_node].mean())
            if level < tree.depth and np.ptp(Y[in_node]):
                left = bins[:, tree.feature[node]] <= tree.cut[node]
                cost = impurity(Y[in_node & left]) + impurity(Y[in_node & ~left])
                assert cost == pytest.approx(
                    best_split_cost(bins[in_node], Y[in_node], impurity)
                )


def test_bootstrap_draws_are_poisson_and_independent():
    block = Block(key=np.arange(200_000))
    first = bootstrap(0.8, 1, 0)(block)
    second = bootstrap(0.8, 1, 1)(block)
    assert (first.mean(), first.var()) == pytest.approx((0.8, 0.8), abs=0.01)
    assert (
        abs(np.corrcoef(first, second)[0, 1]) < 0.01
        and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.01
    )


def brute_force_leaf_values(
    bins, g, h, params: BoostingParams, depth: int
) -> np.ndarray:
    """Return each row's leaf value in a tree built by exhaustive split search."""

    def soft_threshold_gradient(mask):
        return np.sign(g[mask].sum()) * max(abs(g[mask].sum()) - params.l1, 0)

    def score(mask):
        return soft_threshold_gradient(mask) ** 2 / (h[mask].sum() + params.l2)

    all_rows = np.ones(len(g), bool)
    splits = [column <= cut for column in bins.T for cut in np.unique(column)]
    splits = [
        left
        for left in splits
        if depth and min(h[left].sum(), h[~left].sum()) >= params.min_hessian
    ]
    left = max(splits, key=lambda mask: score(mask) + score(~mask), default=None)
    values = np.full(
        len(g), -params.rate * soft_threshold_gradient(all_rows) / (h.sum() + params.l2)
    )
    if left is not None and score(left) + score(~left) > score(all_rows) + 1e-6:
        for mask in (left, ~left):
            values[mask] = brute_force_leaf_values(
                bins[mask], g[mask], h[mask], params, depth - 1
            )
    return values


def test_boosted_trees_match_exhaustive_split_search(binned):
    dataset, binning = binned
    params = BoostingParams(
        stages=4, rate=0.4, max_depth=5, l1=0.5, l2=3, min_hessian=2
    )
    margin = np.full(len(Y), np.log(Y.mean() / (1 - Y.mean())))
    for _ in range(params.stages):
        p = slow.sigmoid(margin)
        margin += brute_force_leaf_values(
            binning.apply(X), p - Y, p * (1 - p), params, params.max_depth
        )
    assert_allclose(
        fit_boosted_trees(dataset, binning, [params])[0].probabilities(X),
        slow.sigmoid(margin),
        atol=1e-5,
    )


def test_gradient_sampling_keeps_global_top_gradients_and_upweights_sampled_rows(spark):
    def compute_margins(block):
        return block.key // 2_500 - 4.0

    # Gradients increase with the key in eight groups of ties, so all top-gradient rows are in the last partition.
    df = spark.range(0, 20_000, 1, 4)
    full_block = Block(key=np.arange(20_000), y=np.zeros(20_000, int))
    with Blocks(df, ["id"], key="id", y=lit(0)) as dataset:
        (stage,) = with_cutoffs(
            dataset,
            [
                BoostingStage(
                    BoostingParams(top_share=0.2, row_share=0.3), 0, compute_margins
                )
            ],
        )
    sampled, (gradients, _) = stage.derivatives(full_block)
    weights = gradients / slow.sigmoid(compute_margins(full_block)[sampled])
    is_top = np.isclose(weights, 1, atol=1e-3)
    assert_allclose(weights[~is_top], 0.8 / 0.3, atol=1e-3)
    assert_allclose(
        [is_top.sum() / 20_000, (~is_top).sum() / 20_000], [0.2, 0.3], atol=0.01
    )
    assert (
        sampled[is_top].min() >= 15_000 and (sampled[is_top] >= 17_500).sum() == 2_500
    )


def test_bagging_matches_separate_fits_on_sampled_rows_and_features(blocks):
    (model,) = fit_bagged(
        blocks,
        Scaling.identity(3),
        [BaggingSettings(members=2, features=3, row_share=0.8, seed=5)],
    )
    expected = []
    for member in range(2):
        indices = np.repeat(KEYS, bootstrap(0.8, 5, member)(Block(key=KEYS)))
        x = X[:, np.random.default_rng([5, member]).integers(3, size=3)]
        expected.append(
            slow.sigmoid(
                slow.add_intercept_column(x) @ slow.logistic(x[indices], Y[indices])
            )
        )
    assert_allclose(model.probabilities(X), np.mean(expected, axis=0), atol=1e-4)


def test_adaboost_reweights_misclassified_rows_and_stops_on_perfect_fit(blocks):
    def is_separable(block):
        return (2 * block.y - 1) * block.x[:, 0] > 1

    model, perfect_model = fit_adaboost(
        blocks, Scaling.identity(3), 4, [None, is_separable]
    )
    sample_weights = np.ones(len(Y))
    for member, member_weight in zip(model.members, model.says):
        misclassified = (X @ member.weights + member.bias > 0) != Y
        error = sample_weights[misclassified].sum() / sample_weights.sum()
        assert member_weight == pytest.approx(np.log((1 - error) / error))
        sample_weights[misclassified] *= (1 - error) / error
    assert len(model.members) > 1 and len(perfect_model.members) == 1


@pytest.mark.parametrize(
    "labels",
    [(X[:, 0] > 0.3), (np.abs(X[:, 0]) > 1.5)],
    ids=["separable", "no line helps"],
)
def test_svm_minimises_hinge_objective_in_degenerate_cases(spark, labels):
    y = labels.astype(int)
    with Blocks(table(spark, y=y), FEATURE_NAMES, y="y") as dataset:
        (model,) = fit_svm_models(dataset, [SvmSettings(Scaling.identity(3))])
    assert slow.hinge_objective(
        np.append(model.weights, model.bias), X, y
    ) <= 1.005 * slow.minimise_hinge_objective(X, y)


@pytest.mark.parametrize(
    ("kernel", "error"),
    [
        (Kernel("linear"), 1e-12),
        (Kernel("poly", 0.5), 1e-10),
        (Kernel("rbf", 0.5), 1e-3),
    ],
)
def test_landmark_features_approximate_kernel(kernel, error):
    x = X[:, [0, 2]]
    features = KernelFeatures.around(kernel, Scaling.identity(2), x[:96]).apply(x)
    assert np.abs(features @ features.T - kernel.between(x, x)).mean() < error


def test_kmeans_isolates_outlier_among_duplicate_points(spark):
    x = np.repeat([[0.0, 0, 0], [1, 0, 0], [500, 0, 0]], [500, 399, 1], axis=0)
    with Blocks(table(spark, x), FEATURE_NAMES, key="key") as dataset:
        k3, k4 = fit_kmeans(dataset, [3, 4])
    assert (
        sorted(k3.centres[:, 0]) == [0, 1, 500] == sorted(set(k4.centres[:, 0]))
        and len(k4.centres) == 4
    )
    assert sorted(k3.sizes) == [1, 399, 500] and sorted(k4.sizes) == [0, 1, 399, 500]
    assert k3.inertia == k4.inertia == 0


def test_kmeans_sizes_and_inertia_match_returned_centroids(blocks):
    for model in fit_kmeans(blocks, [1, 2, 5], tolerance=0.05):
        squared_distances = ((X[:, None] - model.centres) ** 2).sum(axis=2)
        assert (
            model.sizes.tolist()
            == np.bincount(squared_distances.argmin(axis=1)).tolist()
        )
        assert_allclose(model.inertia, squared_distances.min(axis=1).sum())


def test_connected_components_on_graphs_too_large_for_one_task(spark):
    node_ids = np.random.default_rng(2).permutation(120)
    chain = node_ids[:70]
    star = node_ids[70:118]
    pair = node_ids[118:]
    src = np.concatenate([chain[:-1], np.full(len(star) - 1, star[0]), pair[:1]])
    dst = np.concatenate([chain[1:], star[1:], pair[1:]])
    edges_df = make_df_from_columns(
        spark, graph=[0] * len(src) + [1], a=[*src, chain[0]], b=[*dst, star[0]]
    )
    result = frame(
        connected_components(edges_df, ["graph"], edges_per_task=35), "graph", "node"
    )
    expected = {
        (0, node): component.min()
        for component in (chain, star, pair)
        for node in component
    }
    expected |= {(1, node): min(chain[0], star[0]) for node in (chain[0], star[0])}
    assert result.set_index(["graph", "node"]).component.to_dict() == expected


def test_dbscan_matches_reference_on_narrowly_separated_clusters(spark, monkeypatch):
    monkeypatch.setattr("tallywick.models.density._TRIED_POINTS", 32)
    positions = np.linspace(0, 3, 250)
    lines = [
        np.column_stack([positions - offset, positions + offset]) / np.sqrt(2)
        for offset in (0, 1.0001, 2.0, 3.9)
    ]
    border_point = [[-2.95 / np.sqrt(2) - 0.21, 2.95 / np.sqrt(2) - 0.21]]
    duplicates = [[9.0, 9.0]] * 300
    outlier = [[1e6, 0]]
    x = np.random.default_rng(4).permutation(
        np.vstack([*lines, border_point, duplicates, outlier])
    )
    cluster, is_core = slow.dbscan(slow.find_radius_neighbours(x, 1.0), 12)
    result = frame(
        dbscan(table(spark, x, np.zeros(len(x))), FEATURE_NAMES[:2], "key", 1.0, 12),
        "key",
    )
    assert cluster.max() == 3 and (cluster[~is_core] >= 0).sum() == 1
    assert (
        result.cluster.tolist() == cluster.tolist()
        and result.is_core.tolist() == is_core.tolist()
    )


@pytest.mark.parametrize(("width", "radius"), [(1, 0.02), (3, 0.5)])
def test_dbscan_matches_reference_in_one_and_three_dimensions(spark, width, radius):
    cluster, is_core = slow.dbscan(slow.find_radius_neighbours(X[:, :width], radius), 4)
    result = frame(dbscan(table(spark), FEATURE_NAMES[:width], "key", radius, 4), "key")
    assert (
        result.cluster.tolist() == cluster.tolist()
        and result.is_core.tolist() == is_core.tolist()
    )


def test_silhouette_handles_edge_cases_across_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "_CLUSTERS_PER_TILE", 3)
    x = (
        X[:, :2] * 1e-3
        + np.where(KEYS < 3, 1e3, 0)[:, None]
        + np.where(KEYS % 2, 4e-3, 0)[:, None]
    )
    labellings = [
        KEYS % 2,
        np.where(KEYS < 9, KEYS + 2, KEYS % 2),
        KEYS % 7,
        np.zeros(len(x), int),
    ]
    df = make_df_from_columns(
        spark,
        run=np.repeat(range(4), len(x)),
        label=np.concatenate(labellings),
        **dict(zip("ab", np.tile(x.T, 4))),
    )
    result = frame(silhouette.mean_silhouette(df, ["a", "b"], "label", ["run"]), "run")
    assert_allclose(
        result.silhouette,
        [*(slow.silhouette(x, labels) for labels in labellings[:3]), np.nan],
        atol=0.005,
    )


def test_candidate_pruning_reduces_comparisons_without_changing_distances():
    rng = np.random.default_rng(9)
    cluster = np.repeat(np.arange(400), 16)
    all_ids = np.arange(6_400)
    centre = rng.normal(
        rng.uniform(0, 60, (400, 2))[cluster], rng.random((400, 1))[cluster]
    )
    patches = (cluster, centre, rng.uniform(1, 9, 6_400), rng.random(6_400) / 9)
    num_comparisons = 0
    for chunk, candidates in silhouette._candidates(all_ids[:1_280], all_ids, *patches):
        pruned, full = (
            silhouette._distances_to_clusters(chunk, ids, *patches)
            for ids in (candidates, all_ids)
        )
        assert_allclose(pruned, full, rtol=1e-12)
        num_comparisons += len(chunk) * len(candidates)
    assert num_comparisons < 1_280 * 6_400 / 15
