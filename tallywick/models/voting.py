"""Bagging and AdaBoost ensembles of logistic models. Input blocks must have the fields ``key`` and ``y``."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.logistic import fit_logistic_models, build_logistic_problem
from tallywick.models.newton import RowWeights, softplus_and_sigmoid
from tallywick.models.trees import bootstrap
from tallywick.operators.blocks import Block, Blocks

# Member predictions are only averaged or used as votes, so a loose convergence tolerance is enough.
_MEMBER_TOLERANCE = 1e-5


def _member_margins(
    members: Sequence[LinearModel], x: np.ndarray
) -> Iterator[np.ndarray]:
    scaled = members[0].scaling.apply(x) if members else None
    # Unlike a matrix product, einsum rounds every row the same way, so identical rows get identical margins.
    return (
        np.einsum("ij,j->i", scaled, member.weights) + member.bias for member in members
    )


@dataclass(frozen=True)
class BaggingSettings:
    """Hyperparameters for a bagged ensemble of ``members`` models.

    Each model is fitted on ``features`` features and about ``row_share`` of the rows, sampled with replacement.
    """

    members: int
    features: int
    row_share: float
    rows: RowWeights | None = None
    seed: int = 42


@dataclass(frozen=True, eq=False)
class BaggedModel:
    members: Sequence[LinearModel]

    def staged_scores(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the mean predicted probability after each member is added."""
        total = 0.0
        for count, margin in enumerate(_member_margins(self.members, x), start=1):
            total = total + softplus_and_sigmoid(margin)[1]
            yield total / count

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return deque(self.staged_scores(x), maxlen=1)[0]


def fit_bagged(
    blocks: Blocks, scaling: Scaling, settings: Sequence[BaggingSettings]
) -> list[BaggedModel]:
    """Fit one bagged ensemble per entry in ``settings``. All members share the same passes over the data."""
    problems = [
        build_logistic_problem(
            scaling,
            rows=bootstrap(
                config.row_share, config.seed, member_idx, among=config.rows
            ),
            columns=np.random.default_rng([config.seed, member_idx]).integers(
                len(scaling.centre), size=config.features
            ),
        )
        for config in settings
        for member_idx in range(config.members)
    ]
    fitted = iter(fit_logistic_models(blocks, problems, tolerance=_MEMBER_TOLERANCE))
    return [
        BaggedModel([next(fitted) for _ in range(config.members)])
        for config in settings
    ]


@dataclass(eq=False)
class WeightedVote:
    """A weighted hard-voting ensemble. ``says`` holds the vote weight of each member."""

    members: list[LinearModel] = field(default_factory=list)
    says: list[float] = field(default_factory=list)

    def staged_scores(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the weighted fraction of votes for class 1 after each member is added."""
        positive_weight, total_weight = 0.0, 0.0
        for margin, alpha in zip(_member_margins(self.members, x), self.says):
            positive_weight = positive_weight + alpha * (margin > 0)
            total_weight = total_weight + alpha
            yield positive_weight / total_weight
        if not self.members:
            yield np.full(len(x), 0.5)

    def votes(self, x: np.ndarray) -> np.ndarray:
        return deque(self.staged_scores(x), maxlen=1)[0]

    def row_weights(self, subset: RowWeights | None) -> RowWeights:
        """Return row weights for the next member, upweighting misclassified rows and normalising to a mean of 1."""
        members = list(self.members)
        alphas = list(self.says)
        log_normaliser = sum(math.log(2 / (1 + math.exp(-alpha))) for alpha in alphas)

        def compute_weights(block: Block) -> np.ndarray:
            penalties = (
                alpha * ((margin > 0) != block.y)
                for margin, alpha in zip(_member_margins(members, block.x), alphas)
            )
            weights = np.exp(sum(penalties, np.full(len(block.y), -log_normaliser)))
            return weights * subset(block) if subset else weights

        return compute_weights


def fit_adaboost(
    blocks: Blocks,
    scaling: Scaling,
    stages: int = 100,
    subsets: Sequence[RowWeights | None] = (None,),
) -> list[WeightedVote]:
    """Fit discrete AdaBoost (Freund and Schapire, 1997) on each row subset, sharing passes over the data.

    An ensemble stops early if a new member has a weighted error of at least 0.5, in which case the member is
    discarded, or an error of zero, in which case it replaces all previous members.
    """
    ensembles = [WeightedVote() for _ in subsets]
    active = list(zip(ensembles, subsets))
    for _ in range(stages):
        if not active:
            break
        weights = [ensemble.row_weights(subset) for ensemble, subset in active]
        problems = [
            build_logistic_problem(scaling, rows=weight_fn) for weight_fn in weights
        ]
        members = fit_logistic_models(blocks, problems, tolerance=_MEMBER_TOLERANCE)
        next_active = []
        for (ensemble, subset), member, error in zip(
            active, members, _weighted_errors(blocks, members, weights)
        ):
            if error == 0:
                ensemble.members, ensemble.says = [member], [1.0]
            elif error < 0.5 - 1e-12:
                ensemble.members.append(member)
                ensemble.says.append(math.log((1 - error) / error))
                next_active.append((ensemble, subset))
        active = next_active
    return ensembles


def _weighted_errors(
    blocks: Blocks, members: Sequence[LinearModel], weights: Sequence[RowWeights]
) -> np.ndarray:
    def kernel(block: Block) -> np.ndarray:
        error_masks = (
            (margin > 0) != block.y for margin in _member_margins(members, block.x)
        )
        return np.array(
            [
                np.bincount(mask, weight_fn(block), 2)
                for mask, weight_fn in zip(error_masks, weights)
            ]
        )

    correct_weight, error_weight = blocks.reduce(kernel).T
    return error_weight / np.where(
        correct_weight + error_weight > 0, correct_weight + error_weight, np.nan
    )
