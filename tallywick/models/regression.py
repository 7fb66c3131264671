"""Least squares, ridge, lasso and elastic net, fitted and evaluated from moments.

The target is always the last column of the moments. Spark aggregates them in one pass, per fold or stage if needed;
any number of fits and held-out errors can then be computed without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallywick.models.linear import LinearModel, Scaling
from tallywick.operators.moments import Moments, leave_one_out_moments

# Directions in which the standardised features have less variance than this are treated as exactly collinear.
_RANK_TOLERANCE = 1e-12


def get_feature_moments(moments: Moments) -> Moments:
    return moments.select(range(len(moments.mean) - 1))


def from_raw_weights(
    moments: Moments, raw_weights: np.ndarray, scaling: Scaling | None = None
) -> LinearModel:
    """Build a model with zero mean residual from raw-feature weights. Empty input gives an all-NaN model."""
    scaling = scaling or Scaling.identity(len(raw_weights))
    raw_weights = raw_weights if moments.count else np.full(len(raw_weights), np.nan)
    return LinearModel(
        scaling,
        raw_weights * scaling.scale,
        float(moments.mean[-1] - raw_weights @ (moments.mean[:-1] - scaling.centre)),
    )


def _solve_with_null_space(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return raw least-squares weights and a matrix whose columns span the null space."""
    divisor = moments.divisor[:-1]
    eigvals, eigvecs = np.linalg.eigh(
        moments.covariance[:-1, :-1] / np.outer(divisor, divisor)
    )
    nonzero = eigvals > _RANK_TOLERANCE
    weights = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T
        @ (moments.covariance[:-1, -1] / divisor)
        / eigvals[nonzero]
    )
    return weights / divisor, eigvecs[:, ~nonzero] / divisor[:, None]


def _minimise_norm(point: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return (
        point - directions @ np.linalg.lstsq(directions, point, rcond=None)[0]
        if directions.size
        else point
    )


def fit_least_squares(moments: Moments, scaling: Scaling | None = None) -> LinearModel:
    """Fit least squares with an intercept. If rank-deficient, use the minimum-norm weights on the scaled features."""
    scale = scaling.scale if scaling else np.ones(len(moments.mean) - 1)
    raw_weights, null_space = _solve_with_null_space(moments)
    raw_weights = (
        _minimise_norm(raw_weights * scale, null_space * scale[:, None]) / scale
    )
    return from_raw_weights(
        moments, np.where(np.diag(moments.scatter)[:-1] > 0, raw_weights, 0.0), scaling
    )


def fit_minimum_norm(moments: Moments) -> LinearModel:
    """Fit the pseudo-inverse solution on raw features, including the intercept in the minimised norm."""
    raw_weights, null_space = _solve_with_null_space(moments)
    params = np.append(raw_weights, from_raw_weights(moments, raw_weights).bias)
    return from_raw_weights(
        moments,
        _minimise_norm(
            params, np.vstack([null_space, -moments.mean[:-1] @ null_space])
        )[:-1],
    )


def ridge(
    moments: Moments, alpha: float = 1.0, scaling: Scaling | None = None
) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the squared L2 norm of the scaled-feature weights."""
    if alpha == 0:
        return fit_least_squares(moments, scaling)
    scale = scaling.scale if scaling else np.ones(len(moments.mean) - 1)
    raw_weights = _solve_psd(
        moments.scatter[:-1, :-1] + np.diag(alpha * scale**2), moments.scatter[:-1, -1]
    )
    return from_raw_weights(moments, raw_weights, scaling)


def _solve_psd(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system whose variables may differ widely in scale."""
    scale = np.sqrt(np.diag(matrix))
    return (
        np.linalg.solve(
            matrix / np.outer(scale, scale) + 1e-15 * np.eye(len(scale)), rhs / scale
        )
        / scale
    )


def elastic_net(
    moments: Moments,
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
    initial_weights: np.ndarray | None = None,
) -> LinearModel:
    """Minimise half the mean squared error plus ``alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|^2)``.

    ``l1_ratio=1`` is the lasso. This is an active-set method: given the signs of the non-zero weights, the
    optimum solves a linear system. It is exact even for nearly collinear features, and inactive weights are 0.
    """
    num_features = len(moments.mean) - 1
    hessian = moments.covariance[:-1, :-1] + alpha * (1 - l1_ratio) * np.eye(
        num_features
    )
    target_cov = moments.covariance[:-1, -1]
    l1_penalty = alpha * l1_ratio
    weights = (
        np.zeros(num_features)
        if initial_weights is None
        else np.nan_to_num(initial_weights)
    )
    signs = np.sign(weights)
    for _ in range(100 * num_features):
        active = np.flatnonzero(signs)
        candidate = np.zeros(num_features)
        candidate[active] = _solve_psd(
            hessian[np.ix_(active, active)], (target_cov - l1_penalty * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if sign_flips.size:
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        weights = candidate
        neg_gradient = np.where(signs == 0, target_cov - hessian @ weights, 0)
        entering_idx = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_idx]) <= l1_penalty * (1 + 1e-12):
            return from_raw_weights(moments, weights)
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    raise ArithmeticError("the elastic net did not settle on a set of features")


def mean_square(moments: Moments, weights: np.ndarray, offset: float) -> float:
    """Return the mean of ``(weights . row + offset)^2`` over all rows, or NaN for empty input."""
    if not moments.count:
        return np.nan
    return float(
        np.maximum(weights @ moments.covariance @ weights, 0)
        + (weights @ moments.mean + offset) ** 2
    )


def mean_squared_error(model: LinearModel, moments: Moments) -> float:
    return mean_square(moments, np.append(model.raw_weights, -1.0), model.raw_bias)


def r_squared(model: LinearModel, moments: Moments) -> float:
    """Return R2 relative to the target mean of the evaluated rows, or NaN if the target is constant."""
    variance = moments.covariance[-1, -1]
    return (
        float(1 - mean_squared_error(model, moments) / variance)
        if variance > 0
        else np.nan
    )


def compare_models(
    a: LinearModel, b: LinearModel, moments: Moments
) -> dict[str, float]:
    """Return the differences between two models in raw weights (L2), bias (absolute) and predictions (RMS)."""
    weight_diff = a.raw_weights - b.raw_weights
    bias_diff = a.raw_bias - b.raw_bias
    return {
        "weight_shift": float(np.linalg.norm(weight_diff)),
        "bias_shift": abs(bias_diff),
        "prediction_shift": mean_square(moments, np.append(weight_diff, 0.0), bias_diff)
        ** 0.5,
    }


def cross_validate_ridge(
    folds: Sequence[Moments], alphas: Sequence[float]
) -> np.ndarray:
    """Return the held-out R2 for each alpha, averaged over the folds."""
    splits = list(zip(leave_one_out_moments(folds), folds))
    return np.array(
        [
            np.mean([r_squared(ridge(train, alpha), test) for train, test in splits])
            for alpha in alphas
        ]
    )


def penalty_path(
    moments: Moments, l1_ratio: float, num_alphas: int = 100, min_ratio: float = 1e-3
) -> np.ndarray:
    """Return log-spaced alphas from the smallest that zeroes every weight down to ``min_ratio`` times that value."""
    return (
        np.abs(moments.covariance[:-1, -1]).max()
        / l1_ratio
        * min_ratio ** (np.arange(num_alphas) / (num_alphas - 1))
    )


def cross_validate_elastic_net(
    folds: Sequence[Moments], alphas: Sequence[float], l1_ratio: float
) -> np.ndarray:
    """Return the held-out mean squared error for each alpha, averaged over the folds."""
    errors = np.empty((len(folds), len(alphas)))
    for fold_idx, (train, test) in enumerate(zip(leave_one_out_moments(folds), folds)):
        weights = None
        for alpha_idx, alpha in enumerate(alphas):
            model = elastic_net(train, alpha, l1_ratio, weights)
            weights, errors[fold_idx, alpha_idx] = model.weights, mean_squared_error(
                model, test
            )
    return errors.mean(axis=0)
