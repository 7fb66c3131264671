"""Gradient descent for linear and logistic models, with zero-initialised weights and a training history."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.newton import softplus_and_sigmoid, with_intercept
from tallywick.models.regression import fit_least_squares, mean_squared_error
from tallywick.operators.blocks import Block, Blocks, row_uniforms
from tallywick.operators.moments import Moments

# Maximum absolute error at which a predicted iterate is accepted as exact.
_POINT_TOLERANCE = 1e-12


class DivergenceError(ArithmeticError):
    """Raised when the loss becomes non-finite. Lowering the learning rate or standardising features usually helps."""


@dataclass(frozen=True)
class GradientDescentSettings:
    """Hyperparameters for gradient descent.

    Training runs for up to ``epochs`` epochs at learning rate ``rate`` and stops early once the loss changes by less
    than ``tolerance``. The loss includes the L2 term ``penalty * sum(weights ** 2) / (2 * row_count)``. ``clip`` caps
    the L2 norm of the weight gradient.
    """

    rate: float
    epochs: int
    tolerance: float
    penalty: float = 0.0
    clip: float = math.inf
    intercept: bool = True


def fit_linear_gd(
    moments: Moments, scaling: Scaling, settings: GradientDescentSettings
) -> tuple[LinearModel, list[float]]:
    """Minimise half the MSE by full-batch gradient descent. Return the final model and the loss before each step.

    The loss is a quadratic whose coefficients are the moments, so no epoch rescans the data. The bias gradient is
    clipped separately.
    """
    if not moments.count:
        raise ValueError("there are no rows to fit on")
    ols_model = fit_least_squares(moments, scaling)
    ols_params = np.append(ols_model.weights, ols_model.bias)
    min_loss = mean_squared_error(ols_model, moments) / 2
    mean = np.append((moments.mean[:-1] - scaling.centre) / scaling.scale, 1.0)
    hessian = np.outer(mean, mean)
    hessian[:-1, :-1] += moments.covariance[:-1, :-1] / np.outer(
        scaling.scale, scaling.scale
    )
    l2_coeffs = np.append(
        np.full(len(ols_model.weights), settings.penalty / max(moments.count, 1)), 0.0
    )

    params = np.zeros(len(mean))
    losses = []
    prev_excess_loss = math.inf
    with np.errstate(over="ignore", invalid="ignore"):
        for epoch in range(settings.epochs):
            data_gradient, l2_gradient = (
                hessian @ (params - ols_params),
                l2_coeffs * params,
            )
            # Track the excess over the minimum loss separately, so that small changes are not lost to rounding.
            excess_loss = (
                float((params - ols_params) @ data_gradient + params @ l2_gradient) / 2
            )
            if not math.isfinite(min_loss + excess_loss):
                raise DivergenceError(f"the loss is not finite in epoch {epoch}")
            losses.append(min_loss + excess_loss)
            gradient = data_gradient + l2_gradient
            grad_norm = math.hypot(*gradient[:-1])
            if grad_norm > settings.clip:
                gradient[:-1] *= settings.clip / grad_norm
            gradient[-1] = (
                max(-settings.clip, min(gradient[-1], settings.clip))
                if settings.intercept
                else 0.0
            )
            params = params - settings.rate * gradient
            if abs(excess_loss - prev_excess_loss) < settings.tolerance:
                break
            prev_excess_loss = excess_loss
    return LinearModel(scaling, params[:-1], float(params[-1])), losses


class EpochResult(NamedTuple):
    """The model after an epoch, its loss and accuracy on all rows, and the last weight gradient norm after clipping."""

    epoch: int
    loss: float
    accuracy: float
    grad_norm: float
    model: LinearModel


def fit_logistic_gd(
    blocks: Blocks,
    scaling: Scaling,
    settings: GradientDescentSettings,
    num_batches: int = 1,
    seed: int = 42,
    look_ahead: int = 256,
) -> list[EpochResult]:
    """Minimise the mean log loss by gradient descent and return one result per epoch.

    Each epoch uses ``num_batches`` pseudo-random mini-batches. Clipping scales the weight and bias gradients together.

    Standard gradient descent scans the table once per step. Here, one scan evaluates the gradient and Hessian at
    predictions of the next ``look_ahead`` iterates. Steps from correctly predicted iterates are accepted; the Hessians
    correct the other predictions, which converge quadratically. This follows the same trajectory as standard gradient
    descent with about 50x fewer scans and about 5x the computation.
    """
    history = []
    for result in _run_epochs(blocks, scaling, settings, num_batches, seed, look_ahead):
        if not math.isfinite(result.loss):
            raise DivergenceError(f"the loss is not finite in epoch {result.epoch}")
        history.append(result)
        if (
            len(history) > 1
            and abs(result.loss - history[-2].loss) < settings.tolerance
        ):
            break
    return history


def _run_epochs(
    blocks: Blocks,
    scaling: Scaling,
    settings: GradientDescentSettings,
    num_batches: int,
    seed: int,
    look_ahead: int,
) -> Iterator[EpochResult]:
    l2_coeffs = np.append(
        np.full(len(scaling.centre), settings.penalty / max(blocks.rows, 1)), 0.0
    )
    last_step = settings.epochs * num_batches

    def apply_gradient(
        params: np.ndarray, data_gradient: np.ndarray
    ) -> tuple[np.ndarray, float]:
        gradient = data_gradient + l2_coeffs * params
        gradient[-1] *= settings.intercept
        grad_norm = math.hypot(*gradient[:-1])
        clip_factor = settings.clip / grad_norm if grad_norm > settings.clip else 1.0
        return params - settings.rate * clip_factor * gradient, grad_norm * clip_factor

    start_step, predicted_iterates, grad_norm = 0, [np.zeros(len(l2_coeffs))], 0.0
    while start_step <= last_step:
        kernel = _make_path_kernel(
            scaling, np.array(predicted_iterates), start_step, num_batches, seed
        )
        batch_sizes, gradients, hessians, losses, correct_counts = blocks.reduce(kernel)
        # Step forward from the first prediction, which is always exact. ``num_accepted`` counts the finalised iterates.
        params, iterates, num_accepted = predicted_iterates[0], [], 0
        while (
            len(iterates) - num_accepted < look_ahead
            and start_step + len(iterates) <= last_step
        ):
            offset = len(iterates)
            nearest_idx = min(offset, len(predicted_iterates) - 1)
            delta = params - predicted_iterates[nearest_idx]
            corrected_gradient = (
                gradients[nearest_idx] + hessians[nearest_idx] @ delta
            ) / max(batch_sizes[nearest_idx], 1)
            next_params, clipped_norm = apply_gradient(params, corrected_gradient)
            if (
                num_accepted == offset == nearest_idx
                and np.abs(delta).max() <= _POINT_TOLERANCE
            ):
                epoch, batch = divmod(start_step + offset, num_batches)
                if epoch and not batch:
                    loss = losses[offset] / blocks.rows + l2_coeffs @ params**2 / 2
                    model = LinearModel(scaling, params[:-1], float(params[-1]))
                    yield EpochResult(
                        epoch - 1,
                        float(loss),
                        float(correct_counts[offset] / blocks.rows),
                        grad_norm,
                        model,
                    )
                num_accepted, grad_norm = num_accepted + 1, clipped_norm
            iterates.append(params)
            params = next_params
        if not num_accepted:
            raise DivergenceError(
                f"the weights are not finite in epoch {start_step // num_batches}"
            )
        start_step = start_step + num_accepted
        predicted_iterates = iterates[num_accepted:]


def _make_path_kernel(
    scaling: Scaling, iterates: np.ndarray, start_step: int, num_batches: int, seed: int
) -> Callable[[Block], list[np.ndarray]]:
    """Build a kernel that computes the mini-batch size, gradient and Hessian at each iterate.

    At epoch boundaries, it also computes the loss and the number of correct predictions over all rows.
    """

    def kernel(block: Block) -> list[np.ndarray]:
        design_matrix = with_intercept(scaling.apply(block.x))
        num_steps, num_params = iterates.shape
        batch_sizes, losses, correct_counts = np.zeros((3, num_steps))
        gradients = np.zeros((num_steps, num_params))
        hessians = np.zeros((num_steps, num_params, num_params))
        x, y = np.asfortranarray(design_matrix), block.y
        for i, params in enumerate(iterates):
            epoch, batch = divmod(start_step + i, num_batches)
            if not batch:
                logit = design_matrix @ params
                softplus, probability = softplus_and_sigmoid(logit)
                (
                    losses[i],
                    correct_counts[i],
                ) = softplus.sum() - block.y @ logit, np.count_nonzero(
                    (logit >= 0) == block.y
                )
            if num_batches > 1:
                if not (batch and i):
                    batch_ids = (
                        row_uniforms(block.key, seed, epoch) * num_batches
                    ).astype(int)
                row_indices = np.flatnonzero(batch_ids == batch)
                x = design_matrix.take(row_indices, axis=0)
                y = block.y.take(row_indices)
                _, probability = softplus_and_sigmoid(x @ params)
            batch_sizes[i], gradients[i] = len(y), (probability - y) @ x
            hessians[i] = (x.T * (probability * (1 - probability))) @ x
        return [batch_sizes, gradients, hessians, losses, correct_counts]

    return kernel
