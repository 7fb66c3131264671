"""Test the clustering and SVM jobs against brute-force pairwise computations."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallywick.plans import fleet
from tests import brute_force as slow
from tests.tables import frame, load, report

CENTROID_COLUMNS = ["centre_dist", "centre_speed"]


@pytest.fixture(scope="module")
def rows(data_dir):
    return slow.filter_finite_rows(
        load(data_dir, "drivers"), fleet.DRIVING_FEATURES
    ).sort_values(fleet.KEY)


@pytest.fixture(scope="module")
def points(rows):
    return rows[fleet.DRIVING_FEATURES].to_numpy()


@pytest.fixture(scope="module")
def labelled(rows):
    rows = rows[rows.flagged.isin([0, 1])]
    return rows[fleet.DRIVING_FEATURES].to_numpy(), rows.flagged.to_numpy(int)


def test_kmeans_converges_with_near_optimal_inertia(spark, data_dir, points, tmp_path):
    result = frame(fleet.driver_kmeans(spark, data_dir, tmp_path), fleet.KEY)
    centroids = result.groupby("cluster")[CENTROID_COLUMNS].first().to_numpy()
    squared_distances = slow.pairwise_distances(points, centroids) ** 2
    assert (
        len(centroids) == 3
        and (result.cluster == squared_distances.argmin(axis=1)).all()
    )
    assert_allclose(result.squared_distance, squared_distances.min(axis=1))
    means = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (np.abs(means - centroids) <= 0.005 * points.std(axis=0)).all()
    assert result.squared_distance.sum() <= 1.02 * slow.best_kmeans_inertia(points, 3)
    assert report(tmp_path)["silhouette"] == pytest.approx(
        slow.silhouette(points, result.cluster), abs=0.005
    )


def test_selects_k_with_highest_silhouette(spark, data_dir, points):
    result = frame(fleet.driver_choose_k(spark, data_dir), "k", "cluster")
    assert len(result) == 55 and set(result.k[result.chosen]) == {
        result.k[result.silhouette.idxmax()]
    }
    for k, clusters in result.groupby("k"):
        distances = slow.pairwise_distances(
            points, clusters[CENTROID_COLUMNS].to_numpy()
        )
        assert (
            clusters["size"].tolist() == np.bincount(distances.argmin(axis=1)).tolist()
        )
        assert_allclose(clusters.inertia, (distances.min(axis=1) ** 2).sum())
        assert clusters.inertia.max() <= 1.15 * slow.best_kmeans_inertia(points, k)
        assert_allclose(
            clusters.silhouette,
            slow.silhouette(points, distances.argmin(axis=1)) if k > 1 else np.nan,
            atol=0.005,
        )


def test_dbscan_matches_brute_force(spark, data_dir, points):
    labels, is_core = slow.dbscan(
        slow.find_radius_neighbours(slow.standardise(points, points), 0.2), 6
    )
    result = frame(fleet.driver_density_clusters(spark, data_dir), fleet.KEY)
    assert result.is_core.tolist() == is_core.tolist()
    assert result.cluster.tolist() == labels.tolist()


def test_dbscan_parameter_search(spark, data_dir, points):
    scaled = slow.standardise(points, points)
    result = frame(
        fleet.density_parameter_search(spark, data_dir), "eps_tenths", "min_samples"
    )
    assert len(result) == 60 and result.index[result.chosen].tolist() == [
        result.silhouette.idxmax()
    ]
    for eps_tenths, trials in result.groupby("eps_tenths"):
        neighbours = slow.find_radius_neighbours(scaled, eps_tenths / 10)
        for row in trials.itertuples():
            labels, _ = slow.dbscan(neighbours, row.min_samples)
            assert (row.clusters, row.noise_points) == (
                labels.max() + 1,
                (labels < 0).sum(),
            )
            if row.min_samples in (1, 4, 10):
                assert_allclose(
                    row.silhouette,
                    slow.silhouette(scaled, labels) if np.ptp(labels) else np.nan,
                    atol=0.005,
                )


def test_linear_svm_objective_is_near_minimum(spark, data_dir, labelled):
    x, y = labelled
    result = frame(fleet.linear_svm(spark, data_dir), fleet.KEY)
    train_mask = slow.assert_holdout(result.split, label=result.label)
    z = slow.standardise(x, x[train_mask])
    coefficients = np.linalg.lstsq(
        slow.add_intercept_column(z), result.margin, rcond=None
    )[0]
    assert_allclose(
        result.margin, slow.add_intercept_column(z) @ coefficients, atol=1e-9
    )
    assert slow.hinge_objective(
        coefficients, z[train_mask], y[train_mask]
    ) <= 1.002 * slow.minimise_hinge_objective(z[train_mask], y[train_mask])
    assert (result.prediction == (result.margin > 0)).all()


def test_only_rbf_kernel_separates_flagged_drivers(spark, data_dir, labelled, tmp_path):
    x, _ = labelled
    result = frame(
        fleet.kernel_svm_comparison(spark, data_dir, tmp_path), "kernel", fleet.KEY
    )
    accuracies = {}
    for kernel, scored in result.groupby("kernel"):
        test_mask = ~slow.assert_holdout(scored.split, label=scored.label)
        accuracies[kernel] = (scored.prediction == scored.label)[test_mask].mean()
        assert (
            np.isfinite(scored.margin).all()
            and scored.groupby(list(x.T)).margin.nunique().max() == 1
        )
    assert accuracies["rbf"] >= 0.85 > max(accuracies["poly"], accuracies["sigmoid"])
    assert report(tmp_path)["test_accuracy"] == pytest.approx(accuracies)


def test_svm_grid_search(spark, data_dir):
    result = frame(fleet.svm_grid_search(spark, data_dir), "c", "kernel")
    assert len(result) == 40
    assert result.index[result.chosen].tolist() == [result.mean_accuracy.idxmax()]
    assert result.chosen.equals(result.test_accuracy.notna())
    assert result.test_accuracy.max() >= 0.80


def test_decision_regions_cover_and_fit_the_data(spark, data_dir, labelled):
    x, y = labelled
    z = slow.standardise(x, x)
    result = frame(fleet.decision_region_grid(spark, data_dir), "ix", "iy")
    xs, ys = (np.arange(column.min() - 1, column.max() + 1, 0.02) for column in z.T)
    assert_allclose(result.x, np.repeat(xs, len(ys)), atol=1e-9)
    assert_allclose(result.y, np.tile(ys, len(xs)), atol=1e-9)
    ix, iy = np.rint((z - z.min(axis=0) + 1) / 0.02).astype(int).T
    assert (
        result.prediction.to_numpy().reshape(len(xs), -1)[ix, iy] == y
    ).mean() >= 0.85
