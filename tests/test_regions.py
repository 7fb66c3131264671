"""Tests for high-dimensional DBSCAN against a brute-force pairwise reference."""

from __future__ import annotations

import numpy as np
import pytest

from tallywick.models import halos
from tallywick.models.density import dbscan
from tallywick.models.regions import RegionTree, find_neighbours
from tallywick.plans import monitoring
from tests import brute_force as slow
from tests.tables import make_df_from_columns, frame

AXES = list("abcde")


def table(spark, points: np.ndarray):
    return make_df_from_columns(
        spark, key=np.arange(len(points)), **dict(zip(AXES, points.T))
    ).coalesce(3)


@pytest.fixture(scope="module")
def awkward():
    """Return two nearly touching blobs, noise, a chain spaced at exactly the radius, and an extreme outlier.

    A third of the rows are duplicates of a single point.
    """
    rng = np.random.default_rng(6)
    blobs = [rng.normal(centre, 0.7, (500, 5)) for centre in (0, 2.4)]
    chain = np.repeat(np.arange(40.0), 2)[:, None] * [0, 1, 0, 0, 0] + 20
    parts = [
        *blobs,
        rng.uniform(-4, 6, (200, 5)),
        chain,
        np.full((640, 5), -3.0),
        np.full((1, 5), 1e9),
    ]
    return rng.permutation(np.vstack(parts))


def test_bounding_box_search_finds_all_neighbour_pairs(awkward):
    adjacency = np.zeros((700, len(awkward)), bool)
    for query_indices, candidate_indices, is_neighbour in find_neighbours(
        awkward[:700], awkward, 1.0
    ):
        adjacency[np.ix_(query_indices, candidate_indices)] = is_neighbour
    assert (adjacency == (slow.pairwise_distances(awkward[:700], awkward) <= 1.0)).all()


@pytest.mark.parametrize(
    ("radius", "min_samples"), [(0.5, 1), (0.7, 3), (1.0, 6), (3.0, 40), (0.1, 999)]
)
def test_single_region_clustering_matches_brute_force(awkward, radius, min_samples):
    labels, is_core = slow.dbscan(
        slow.find_radius_neighbours(awkward, radius), min_samples
    )
    points, keys, weights = np.unique(
        awkward, axis=0, return_index=True, return_counts=True
    )
    components = dict(
        zip(*halos._find_local_components(keys, points, weights, radius, min_samples))
    )
    assert components == {
        key: np.flatnonzero(is_core & (labels == labels[key]))[0]
        for key in keys
        if is_core[key]
    }


def test_regions_are_balanced_and_halos_contain_all_neighbours(spark, awkward):
    x = np.unique(awkward, axis=0)
    tree = RegionTree.fit(table(spark, x), AXES, 100)
    region_ids = tree.home(x)
    candidates = dict(tree.within_reach(x, 1.0))
    adjacency = slow.pairwise_distances(x, x) <= 1.0
    assert (
        np.bincount(region_ids).max() <= 100
        and 0 < (tree.home(x, across_seam=True) != region_ids).mean() < 0.3
    )
    assert all(
        set(np.flatnonzero(adjacency[region_ids == region].any(axis=0)))
        <= set(candidates[region])
        for region in set(region_ids)
    )
    assert sum(map(len, candidates.values())) < len(x) * len(candidates) / 2


@pytest.mark.parametrize(
    "most_draws", [1 << 19, 150], ids=["small regions", "regions in chunks"]
)
def test_multi_region_clustering_matches_brute_force(
    spark, awkward, monkeypatch, most_draws
):
    monkeypatch.setattr("tallywick.models.regions._MOST_DRAWS", most_draws)
    labels, is_core = slow.dbscan(slow.find_radius_neighbours(awkward, 1.0), 6)
    result = frame(
        dbscan(table(spark, awkward), AXES, "key", 1.0, 6, region_points=70), "key"
    )
    assert labels.max() >= 3 and (labels[~is_core] >= 0).any() and (labels < 0).any()
    assert (
        result.cluster.tolist() == labels.tolist()
        and result.is_core.tolist() == is_core.tolist()
    )


def test_dense_cluster_interior_is_not_replicated_to_halos(spark, monkeypatch):
    row_counts, original_stored = {}, halos.stored

    def store_and_count(df, label):
        row_counts[label] = (stored_df := original_stored(df, label)).count()
        return stored_df

    monkeypatch.setattr(halos, "stored", store_and_count)
    cube_df = table(spark, np.random.default_rng(0).random((6_000, 5)))
    graph = halos.build_neighbour_graph(
        cube_df, AXES, "key", radius=0.8, min_samples=6, region_points=200
    )
    assert graph.nodes.collect() == [(0, 6)] and row_counts["visitors"] == 0


def test_empty_input_produces_no_clusters(spark):
    assert dbscan(table(spark, np.zeros((0, 5))), AXES, "key", 1.0, 6).collect() == []


def test_feature_log_anomalies_match_brute_force(spark, data_dir):
    log, x = slow.feature_log(data_dir)
    labels, is_core = slow.dbscan(
        slow.find_radius_neighbours(slow.standardise(x, x), 0.6), 6
    )
    result = frame(monitoring.input_anomaly_detection(spark, data_dir), "row_id")
    assert all(
        result[name].tolist() == log[name].tolist()
        for name in ("row_id", "stage", "feed")
    )
    assert (
        result.cluster.tolist() == labels.tolist()
        and result.is_core.tolist() == is_core.tolist()
    )
