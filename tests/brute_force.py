"""Single-machine reference implementations of the statistics and models, written for clarity, to verify the jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tests.tables import load


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -700, 700)))


def add_intercept_column(x):
    return np.column_stack([x, np.ones(len(x))])


def divisor(scale):
    return np.where(scale < 1e-12, 1.0, scale)


def standardise(x, train):
    return (x - train.mean(axis=0)) / divisor(train.std(axis=0))


def capped(x, train):
    q1, q3 = np.quantile(train, [0.25, 0.75], axis=0)
    return np.clip(x, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def filter_finite_rows(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    return pdf[np.isfinite(pdf[list(columns)].astype(float)).all(axis=1)]


def most_frequent_value(values: pd.Series):
    return min(values.mode())


def feature_log(
    data_dir, *finite_cols: str, labelled: bool = False
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the valid feature log rows, sorted by ``row_id``, and their feature matrix."""
    log = load(data_dir, "feature_log").sort_values("row_id")
    log = filter_finite_rows(
        log[
            [
                x is not None and len(x) == 8 and np.isfinite(x).all()
                for x in log.features
            ]
        ],
        finite_cols,
    )
    log = log[log.y_true.isin([0, 1])] if labelled else log
    return log.reset_index(drop=True), np.stack(log.features)


def assert_holdout(
    split: pd.Series, test_fraction: float = 0.2, label: pd.Series | None = None
) -> np.ndarray:
    """Check the size of the test set, and return the mask of the training rows."""
    assert set(split) == {"train", "test"}
    for _, stratum in split.groupby(
        label if label is not None else np.zeros(len(split))
    ):
        assert (stratum == "test").sum() == math.ceil(
            round(len(stratum) * test_fraction, 9)
        )
    return (split == "train").to_numpy()


def ridge(x, y, alpha: float = 0.0):
    """Return the ridge weights followed by the unpenalised intercept. ``alpha=0`` gives the minimum-norm weights."""
    augmented = np.vstack([x - x.mean(axis=0), math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-11
    )[0]
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def elastic_net(x, y, alpha: float, l1_ratio: float):
    """Fit an elastic net by coordinate descent."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x)
    xy_cov = centred.T @ (y - y.mean()) / len(x)
    weights = np.zeros(x.shape[1])
    prev_weights = np.ones(x.shape[1])
    while np.abs(weights - prev_weights).max() > 1e-13:
        prev_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram)):
            residual_cov = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - alpha * l1_ratio, 0)
                / (gram[j, j] + alpha * (1 - l1_ratio))
            )
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def mse(model, x, y) -> float:
    return np.mean((add_intercept_column(x) @ model - y) ** 2)


def r2(model, x, y) -> float:
    return 1 - mse(model, x, y) / np.var(y)


def logistic(x, y, penalty: float = 1.0):
    """Fit by iteratively reweighted least squares and return the weights followed by the unpenalised intercept."""
    design = add_intercept_column(x)
    l2_penalties = np.append(np.full(x.shape[1], penalty), 0)
    model = np.zeros(design.shape[1])
    for _ in range(25):
        p = sigmoid(design @ model)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(l2_penalties)
        model -= np.linalg.lstsq(
            hessian, design.T @ (p - y) + l2_penalties * model, rcond=1e-16
        )[0]
    return model


def softmax(z):
    exp_z = np.exp(z - z.max(axis=1, keepdims=True))
    return exp_z / exp_z.sum(axis=1, keepdims=True)


def multinomial(x, y):
    """Fit using a fixed Hessian bound and return the classes and one column of weights and intercept per class."""
    classes = np.unique(y)
    design = add_intercept_column(x)
    l2_penalties = np.append(np.ones(x.shape[1]), 0)
    inv_hessian_bound = np.linalg.inv(design.T @ design / 2 + np.diag(l2_penalties))
    model = np.zeros((design.shape[1], len(classes)))
    step = 1.0
    while np.abs(step).max() > 1e-12:
        step = inv_hessian_bound @ (
            design.T @ (softmax(design @ model) - (y[:, None] == classes))
            + l2_penalties[:, None] * model
        )
        model -= step
    return classes, model


def roc_auc(y, score) -> float:
    y = np.asarray(y)
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    positives = y.sum()
    return (ranks[y == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(y) - positives)
    )


def log_loss(y, p) -> float:
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return -np.mean(np.where(y == 1, np.log(p), np.log(1 - p)))


def pairwise_distances(a, b):
    return np.sqrt(sum((u[:, None] - v[None, :]) ** 2 for u, v in zip(a.T, b.T)))


def silhouette(points, labels) -> float:
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    membership = np.eye(len(sizes))[cluster_ids]
    distance_sums = np.vstack(
        [
            pairwise_distances(chunk, points) @ membership
            for chunk in np.array_split(points, 1 + len(points) // 200)
        ]
    )
    a = distance_sums[np.arange(len(cluster_ids)), cluster_ids] / np.maximum(
        sizes[cluster_ids] - 1, 1
    )
    b = np.where(membership > 0, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_ids] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    ).mean()


def find_radius_neighbours(points, radius: float) -> list[np.ndarray]:
    return [
        np.flatnonzero(pairwise_distances(point[None, :], points)[0] <= radius)
        for point in points
    ]


def dbscan(
    neighbours: list[np.ndarray], min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster IDs and core point mask. Points must be sorted by key."""
    is_core = np.array(
        [len(neighbour_ids) >= min_samples for neighbour_ids in neighbours]
    )
    cluster_ids = np.full(len(is_core), -1)
    num_clusters = 0
    for start in np.flatnonzero(is_core):
        if cluster_ids[start] < 0:
            cluster_ids[start], frontier = num_clusters, [start]
            while frontier:
                neighbour_ids = neighbours[frontier.pop()]
                unassigned = neighbour_ids[cluster_ids[neighbour_ids] < 0]
                cluster_ids[unassigned] = num_clusters
                frontier += unassigned[is_core[unassigned]].tolist()
            num_clusters += 1
    return cluster_ids, is_core


def best_kmeans_inertia(points, k: int, restarts: int = 6) -> float:
    """Return the lowest inertia over several runs of Lloyd's algorithm with k-means++ initialisation."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(restarts):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k:
            sq_distances = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(20):
            cluster_ids = pairwise_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[cluster_ids == i].mean(axis=0) for i in np.unique(cluster_ids)]
            )
        best_inertia = min(
            best_inertia, (pairwise_distances(points, centres).min(axis=1) ** 2).sum()
        )
    return best_inertia


def hinge_objective(model, x, y) -> float:
    return (
        model[:-1] @ model[:-1] / 2
        + np.maximum(0, 1 - (2 * y - 1) * (add_intercept_column(x) @ model)).sum()
    )


def minimise_hinge_objective(x, y) -> float:
    """Minimise the hinge objective by iterative quadratic majorisation and return its final value."""
    signed_design = add_intercept_column(x) * (2 * y - 1)[:, None]
    penalty_matrix = np.diag(np.append(np.ones(x.shape[1]), 0))
    model = np.zeros(signed_design.shape[1])
    for _ in range(1000):
        margin_gap = np.maximum(np.abs(1 - signed_design @ model), 1e-8)
        model = np.linalg.solve(
            penalty_matrix
            + signed_design.T @ (signed_design / (2 * margin_gap)[:, None]),
            signed_design.T @ ((1 + margin_gap) / (2 * margin_gap)),
        )
    return hinge_objective(model, x, y)
