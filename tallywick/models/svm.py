"""Support vector classifiers, linear or with an approximate kernel.

The hinge loss is approximated with progressively less smoothing, and each stage is solved by Newton's method. Kernels
use Nystroem features computed against a fixed number of landmark rows (Williams and Seeger, 2001), so every
row contributes to the fit but the full kernel matrix is never built.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallywick.functions.columns import as_columns
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.newton import OptimisationProblem, RowWeights, LossTerms, minimise
from tallywick.operators.blocks import Blocks
from tallywick.operators.splits import random_order

NUM_LANDMARKS = 96

# How much each smoothed loss exceeds the hinge loss at the hinge point. The last value bounds the error per row.
_SMOOTHING_SCHEDULE = (0.5, 0.125, 0.03, 0.008, 0.002)
_EIGENVALUE_CUTOFF = 1e-7


@dataclass(frozen=True)
class Kernel:
    """A kernel function: ``u.v``, ``(gamma u.v)^3``, ``exp(-gamma |u - v|^2)`` or ``tanh(gamma u.v)``."""

    name: Literal["linear", "poly", "rbf", "sigmoid"]
    gamma: float = 1.0

    def between(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix element-wise, so that identical rows give exactly equal values."""
        if self.name == "rbf":
            sq_dist = np.zeros((len(u), len(v)))
            diffs = np.empty((len(u), len(v)))
            for a, b in zip(u.T, np.ascontiguousarray(v.T)):
                sq_dist += np.square(np.subtract.outer(a, b, out=diffs), out=diffs)
            return np.exp(np.multiply(sq_dist, -self.gamma, out=sq_dist), out=sq_dist)
        dot_products = sum(np.multiply.outer(a, b) for a, b in zip(u.T, v.T))
        if self.name == "poly":
            return self.gamma**3 * dot_products * dot_products * dot_products
        if self.name == "sigmoid":
            return np.tanh(self.gamma * dot_products)
        if self.name == "linear":
            return dot_products
        raise ValueError(f"unknown kernel {self.name!r}")


@dataclass(frozen=True, eq=False)
class KernelFeatures:
    """Nystroem features whose dot products approximate the kernel of the scaled rows, or its positive part."""

    kernel: Kernel
    scaling: Scaling
    landmarks: np.ndarray
    basis: np.ndarray

    @classmethod
    def around(
        cls, kernel: Kernel, scaling: Scaling, raw_landmarks: np.ndarray
    ) -> KernelFeatures:
        landmarks = scaling.apply(raw_landmarks)
        eigvals, eigvecs = np.linalg.eigh(kernel.between(landmarks, landmarks))
        above_cutoff = eigvals > _EIGENVALUE_CUTOFF * np.abs(eigvals).max()
        return cls(
            kernel,
            scaling,
            landmarks,
            eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff]),
        )

    def similarities(self, x: np.ndarray) -> np.ndarray:
        return self.kernel.between(self.scaling.apply(x), self.landmarks)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self.similarities(x[i : i + 1024]) @ self.basis
                for i in range(0, len(x), 1024)
            ]
        )


@dataclass(frozen=True, eq=False)
class KernelModel:
    features: KernelFeatures
    weights: np.ndarray
    bias: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        # Exact summation is independent of the memory layout of the basis, which changes when a model is reloaded.
        landmark_weights = np.array(
            [math.fsum(terms) for terms in self.features.basis * self.weights]
        )
        return (self.features.similarities(x) * landmark_weights).sum(
            axis=1
        ) + self.bias


class SvmSettings(NamedTuple):
    """Settings for a fit minimising half the squared weights plus ``c`` times the summed hinge loss over ``rows``."""

    features: Scaling | KernelFeatures
    c: float = 1.0
    rows: RowWeights | None = None


def sample_landmarks(
    df: DataFrame,
    feature_cols: Sequence[str],
    key_col: str,
    num_landmarks: int = NUM_LANDMARKS,
    seed: int = 7,
) -> np.ndarray:
    """Return the features of a deterministic sample of ``num_landmarks`` rows."""
    return np.array(
        df.orderBy(random_order([key_col], seed))
        .limit(num_landmarks)
        .select(as_columns(feature_cols))
        .collect(),
        dtype=float,
    )


def hinge_terms(
    smoothing: float,
    design: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    point: np.ndarray,
) -> LossTerms:
    """Return the smoothed hinge loss with its gradient and Hessian.

    The hinge ``max(t, 0)`` is replaced by the hyperbola ``(t + sqrt(t^2 + 4 smoothing^2)) / 2``.
    """
    y_signed = 2.0 * y - 1
    slack = 1 - y_signed * (design @ point)
    root = np.sqrt(slack * slack + 4 * smoothing**2)
    slope = (1 + slack / root) / 2
    curvature = 2 * smoothing**2 / (root * root * root)
    return (
        weights @ (slack + root) / 2,
        -(weights * slope * y_signed) @ design,
        (design.T * (weights * curvature)) @ design,
    )


def fit_svm_models(
    blocks: Blocks, configs: Sequence[SvmSettings]
) -> list[LinearModel | KernelModel]:
    """Fit all models in shared passes over the data. The blocks' field ``y`` is the label, 0 or 1."""

    def build_problem(config: SvmSettings, smoothing: float) -> OptimisationProblem:
        num_features = (
            len(config.features.centre)
            if isinstance(config.features, Scaling)
            else config.features.basis.shape[1]
        )
        penalty = np.append(np.full(num_features, 1 / config.c), 0.0)
        return OptimisationProblem(
            partial(hinge_terms, smoothing), config.features, penalty, config.rows
        )

    solutions = None
    for smoothing in _SMOOTHING_SCHEDULE:
        solutions = minimise(
            blocks,
            [build_problem(config, smoothing) for config in configs],
            solutions,
            tolerance=smoothing / 25,
        )
    return [
        (LinearModel if isinstance(config.features, Scaling) else KernelModel)(
            config.features, params[:-1], float(params[-1])
        )
        for config, params in zip(configs, solutions)
    ]
