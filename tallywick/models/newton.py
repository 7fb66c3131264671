"""Newton's method for solving many convex problems in shared passes over the data.

Each pass computes the loss, gradient and Hessian of every unconverged fit. A logistic model converges in about six
passes regardless of feature scaling, whereas a quasi-Newton method needs dozens per model. The size of the Hessian
limits this approach to a few hundred parameters per model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

import numpy as np

from tallywick.operators.blocks import Block, Blocks

# Returns the sample weight of each row in a block. Zero or False excludes the row from the fit.
RowWeights = Callable[[Block], np.ndarray]

# The summed loss, its gradient and its Hessian.
LossTerms = tuple[float, np.ndarray, np.ndarray]


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the maximum number of passes."""


class FeatureMap(Protocol):
    def apply(self, x: np.ndarray) -> np.ndarray:
        """Transform raw features into model inputs."""


@dataclass(frozen=True, eq=False)
class OptimisationProblem:
    """Minimise the weighted sum of ``loss`` over the rows plus half of ``penalty`` times the squared parameters.

    ``loss(design, y, weights, parameters)`` returns a block's summed loss, gradient and Hessian. The design matrix
    holds the mapped features, optionally restricted to ``columns``, followed by an intercept column of ones.
    """

    loss: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], LossTerms]
    features: FeatureMap
    penalty: np.ndarray
    rows: RowWeights | None = None
    columns: np.ndarray | None = None


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def softplus_and_sigmoid(logit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``ln(1 + exp(logit))`` and the logistic function without overflow."""
    exp_neg_abs = np.exp(-np.minimum(np.abs(logit), 200.0))
    return np.maximum(logit, 0) + np.log1p(exp_neg_abs), np.where(
        logit >= 0, 1.0, exp_neg_abs
    ) / (1 + exp_neg_abs)


@dataclass
class _LineSearchState:
    """Line search state for one problem: the best point so far, its objective and the current trial step."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    slope: float = 0.0


def minimise(
    blocks: Blocks,
    problems: Sequence[OptimisationProblem],
    initial_points: Sequence[np.ndarray] | None = None,
    tolerance: float = 1e-11,
    max_passes: int = 200,
) -> list[np.ndarray]:
    """Return the optimal parameters of each problem. Raises ``ConvergenceError`` after ``max_passes``.

    A problem converges with one final step once the predicted decrease is below ``tolerance`` times the objective.
    """
    initial_points = initial_points or [
        np.zeros(len(problem.penalty)) for problem in problems
    ]
    states = [_LineSearchState(point, np.zeros(len(point))) for point in initial_points]
    unconverged = list(zip(problems, states))
    for _ in range(max_passes):
        if not unconverged:
            break
        totals = blocks.reduce(
            _make_loss_kernel(
                [(problem, state.point + state.step) for problem, state in unconverged]
            )
        )
        unconverged = [
            pair
            for pair, total in zip(unconverged, totals)
            if _advance_line_search(*pair, total, tolerance)
        ]
    if unconverged:
        raise ConvergenceError(
            f"{len(unconverged)} fits did not converge in {max_passes} passes"
        )
    return [state.point for state in states]


def _make_loss_kernel(
    trials: Sequence[tuple[OptimisationProblem, np.ndarray]],
) -> Callable[[Block], list[np.ndarray]]:
    def evaluate_block(block: Block) -> list[np.ndarray]:
        totals = []
        for feature_map, group in groupby(trials, key=lambda trial: trial[0].features):
            design, group = with_intercept(feature_map.apply(block.x)), list(group)
            if all(problem.columns is not None for problem, _ in group):
                design = np.asfortranarray(design)
            totals += [
                _compute_loss_terms(problem, point, design, block)
                for problem, point in group
            ]
        return totals

    return evaluate_block


def _compute_loss_terms(
    problem: OptimisationProblem, point: np.ndarray, design: np.ndarray, block: Block
) -> np.ndarray:
    """Return the block's total row weight, loss, gradient and Hessian as one flat array."""
    y, weights = block.y, np.ones(len(design))
    if problem.columns is not None:
        design = design.T.take(np.append(problem.columns, -1), axis=0).T
    if problem.rows:
        weights = problem.rows(block)
        row_idx = np.flatnonzero(weights != 0)
        design = (
            design.take(row_idx, axis=0)
            if problem.columns is None
            else design.T.take(row_idx, axis=1).T
        )
        y = y.take(row_idx)
        weights = weights.take(row_idx).astype(float)
    loss, gradient, hessian = problem.loss(design, y, weights, point)
    return np.concatenate([[weights.sum(), loss], gradient, hessian.ravel()])


def _advance_line_search(
    problem: OptimisationProblem,
    state: _LineSearchState,
    total: np.ndarray,
    tolerance: float,
) -> bool:
    """Accept the trial step or backtrack, and return whether another pass is needed."""
    num_params = len(state.point)
    trial = state.point + state.step
    total_weight = total[0]
    objective = total[1] + 0.5 * problem.penalty @ trial**2
    if objective > state.objective + 1e-13 * total_weight:
        # Backtrack to the minimum of the quadratic that interpolates both objectives and the initial slope.
        step_scale = np.clip(
            state.slope / (2 * (state.slope - (objective - state.objective))), 0.05, 0.5
        )
        state.step, state.slope = state.step * step_scale, state.slope * step_scale
        return True
    gradient = total[2 : 2 + num_params] + problem.penalty * trial
    hessian = total[2 + num_params :].reshape(num_params, num_params) + np.diag(
        problem.penalty
    )
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
    step = (
        -np.linalg.solve(
            hessian / np.outer(scale, scale) + 1e-12 * np.eye(num_params),
            gradient / scale,
        )
        / scale
    )
    state.point, state.objective, state.step, state.slope = (
        trial,
        objective,
        step,
        gradient @ step,
    )
    if -state.slope > tolerance * max(objective, 1e-3 * total_weight):
        return True
    state.point = trial + step
    return False
