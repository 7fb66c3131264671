"""Binary and multinomial logistic regression with L2 regularisation.

Labels are read from the ``y`` field of each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, coalesce, get, lit

from tallywick.functions.columns import as_column
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.newton import (
    FeatureMap,
    OptimisationProblem,
    RowWeights,
    LossTerms,
    softplus_and_sigmoid,
    minimise,
)
from tallywick.operators.blocks import Blocks, Features
from tallywick.operators.bounded import collect_bounded
from tallywick.operators.moments import Moments

_MAX_CLASSES = 200


def log_loss_terms(
    design: np.ndarray, y: np.ndarray, weights: np.ndarray, point: np.ndarray
) -> LossTerms:
    if ((y != 0) & (y != 1)).any():
        raise ValueError("labels must be 0 or 1")
    logit = design @ point
    softplus, probability = softplus_and_sigmoid(logit)
    curvature = weights * probability * (1 - probability)
    return (
        weights @ (softplus - y * logit),
        (weights * (probability - y)) @ design,
        (design.T * curvature) @ design,
    )


def build_logistic_problem(
    scaling: Scaling,
    penalty: float = 1.0,
    rows: RowWeights | None = None,
    columns: np.ndarray | None = None,
) -> OptimisationProblem:
    """Build the objective: total log loss plus ``penalty / 2`` times the sum of squared weights.

    The intercept is not penalised.
    """
    num_features = len(scaling.centre if columns is None else columns)
    return OptimisationProblem(
        log_loss_terms,
        scaling,
        np.append(np.full(num_features, float(penalty)), 0.0),
        rows,
        columns,
    )


def fit_logistic_models(
    blocks: Blocks,
    problems: Sequence[OptimisationProblem],
    initial_models: Sequence[LinearModel] = (),
    tolerance: float = 1e-11,
) -> list[LinearModel]:
    """Fit one model per problem in shared passes. Features that a problem does not use get weight 0."""
    solutions = minimise(
        blocks,
        problems,
        [np.append(model.weights, model.bias) for model in initial_models],
        tolerance,
    )
    models = []
    for problem, solution in zip(problems, solutions):
        num_features = len(problem.features.centre)
        weights = (
            solution[:-1]
            if problem.columns is None
            else np.bincount(problem.columns, solution[:-1], num_features)
        )
        models.append(LinearModel(problem.features, weights, float(solution[-1])))
    return models


def compute_block_moments(blocks: Blocks, *subsets: RowWeights) -> list[Moments]:
    """Compute feature moments in one pass for each row subset, or for all rows if no subset is given."""
    return blocks.reduce(
        lambda block: [Moments.of(block.x[row_filter(block)]) for row_filter in subsets]
        or [Moments.of(block.x)]
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    scaling: Scaling | None = None,
    penalty: float = 1.0,
) -> LinearModel:
    """Fit a logistic regression on all of ``df``. Without ``scaling``, features are centred but not rescaled."""
    with Blocks(df, features, y=label) as blocks:
        scaling = scaling or Scaling.centred(*compute_block_moments(blocks))
        return fit_logistic_models(blocks, [build_logistic_problem(scaling, penalty)])[
            0
        ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class MultinomialModel:
    """A softmax classifier with one row of ``weights`` and one bias for each of the sorted ``classes``."""

    features: FeatureMap
    classes: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(self.features.apply(x) @ self.weights.T + self.biases)

    def class_at(self, index: Column) -> Column:
        return get(lit(self.classes.tolist()), index.cast("int"))

    def likeliest(self, probabilities: str) -> Column:
        """Return the most probable class from the ``probabilities`` array column. Ties go to the lowest class."""
        return self.class_at(
            array_position(probabilities, array_max(probabilities)) - 1
        )

    def probability_of(self, probabilities: str, label: str) -> Column:
        """Return the entry for ``label`` in the ``probabilities`` array column, or 0 for an unseen class."""
        index = (
            array_position(lit(self.classes.tolist()), as_column(label)).cast("int") - 1
        )
        return coalesce(get(probabilities, index), lit(0.0))


def fit_multinomial(
    df: DataFrame,
    features: Features,
    label: str,
    feature_map: FeatureMap,
    num_features: int,
    penalty: float = 1.0,
) -> MultinomialModel:
    """Fit a multinomial logistic regression on the ``num_features`` outputs of ``feature_map``.

    Minimises the total cross-entropy plus ``penalty / 2`` times the sum of squared weights.
    """
    return fit_multinomial_models(
        df, features, label, [feature_map], num_features, penalty
    )[0]


def fit_multinomial_models(
    df: DataFrame,
    features: Features,
    label: str,
    feature_maps: Sequence[FeatureMap],
    num_features: int,
    penalty: float = 1.0,
) -> list[MultinomialModel]:
    """Fit one model per feature map in shared passes. See ``fit_multinomial``."""
    labels = collect_bounded(
        df.select(as_column(label)).distinct(), "classes", _MAX_CLASSES
    )
    classes = np.array(sorted(row[0] for row in labels))
    params_per_class = num_features + 1

    def cross_entropy_terms(
        design: np.ndarray, y: np.ndarray, weights: np.ndarray, point: np.ndarray
    ) -> LossTerms:
        probability = _softmax(design @ point.reshape(-1, params_per_class).T)
        one_hot = y[:, None] == classes
        expanded_design = (probability[:, :, None] * design[:, None, :]).reshape(
            len(design), -1
        )
        weighted_design = expanded_design.T * weights
        hessian = -weighted_design @ expanded_design
        diagonal_blocks = weighted_design @ design
        for start in range(0, len(point), params_per_class):
            hessian[
                start : start + params_per_class, start : start + params_per_class
            ] += diagonal_blocks[start : start + params_per_class]
        loss = -weights @ np.log(np.maximum(probability[one_hot], np.finfo(float).tiny))
        return loss, (((probability - one_hot).T * weights) @ design).ravel(), hessian

    penalties = np.tile(
        np.append(np.full(num_features, float(penalty)), 0.0), len(classes)
    )
    with Blocks(df, features, y=label) as blocks:
        solutions = minimise(
            blocks,
            [
                OptimisationProblem(cross_entropy_terms, feature_map, penalties)
                for feature_map in feature_maps
            ],
        )
    param_matrices = [solution.reshape(-1, params_per_class) for solution in solutions]
    return [
        MultinomialModel(feature_map, classes, params[:, :-1], params[:, -1])
        for feature_map, params in zip(feature_maps, param_matrices)
    ]
