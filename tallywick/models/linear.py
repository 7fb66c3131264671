"""Linear models and the feature scaling used to fit them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.columns import double_sql, quoted
from tallywick.functions.numeric import sigmoid
from tallywick.operators.moments import Moments


@dataclass(frozen=True, eq=False)
class Scaling:
    """Scales features as ``(x - centre) / scale``, first clipping raw values to ``[lower, upper]`` if those are set."""

    centre: np.ndarray
    scale: np.ndarray
    lower: np.ndarray | None = None
    upper: np.ndarray | None = None

    @classmethod
    def identity(cls, num_features: int) -> Scaling:
        return cls(np.zeros(num_features), np.ones(num_features))

    @classmethod
    def standard(cls, moments: Moments, only: Sequence[bool] | bool = True) -> Scaling:
        """Standardise all features, or those selected by ``only``, by mean and population standard deviation."""
        return cls(
            np.where(only, moments.mean, 0.0), np.where(only, moments.divisor, 1.0)
        )

    @classmethod
    def centred(cls, moments: Moments) -> Scaling:
        """Mean-centre the features without rescaling them.

        With an unpenalised intercept, this leaves the weights unchanged but improves numerical conditioning.
        """
        return cls(moments.mean, np.ones(len(moments.mean)))

    def clipped(self, low: float, high: float) -> Scaling:
        """Return a copy of this scaling with its output clipped to ``[low, high]``."""
        return replace(
            self,
            lower=self.centre + low * self.scale,
            upper=self.centre + high * self.scale,
        )

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (
            (x if self.lower is None else np.clip(x, self.lower, self.upper))
            - self.centre
        ) / self.scale

    def sql(self, names: Sequence[str]) -> list[str]:
        exprs = [f"double({quoted(name)})" for name in names]
        if self.lower is not None:
            exprs = [
                f"nvl2({expr}, least(greatest({expr}, {double_sql(low)}), {double_sql(high)}), NULL)"
                for expr, low, high in zip(exprs, self.lower, self.upper, strict=True)
            ]
        return [
            (
                expr
                if (centre, scale) == (0, 1)
                else f"(({expr} - {double_sql(centre)}) / {double_sql(scale)})"
            )
            for expr, centre, scale in zip(exprs, self.centre, self.scale, strict=True)
        ]

    def columns(self, names: Sequence[str], prefix: str = "") -> dict[str, Column]:
        """Return the scaled feature columns, keyed by ``prefix`` plus the original name."""
        return {prefix + name: F.expr(sql) for name, sql in zip(names, self.sql(names))}


@dataclass(frozen=True, eq=False)
class LinearModel:
    """The model ``bias + weights . scaled features``. Scoring is a projection and gives null if any feature is null."""

    scaling: Scaling
    weights: np.ndarray
    bias: float

    @property
    def features(self) -> Scaling:
        """Alias for ``scaling``, matching the name that other models use for their feature map."""
        return self.scaling

    @property
    def raw_weights(self) -> np.ndarray:
        return self.weights / self.scaling.scale

    @property
    def raw_bias(self) -> float:
        return float(self.bias - self.raw_weights @ self.scaling.centre)

    def margin(self, features: Sequence[str]) -> Column:
        terms = [
            f"{double_sql(weight)} * {expr}"
            for weight, expr in zip(self.weights, self.scaling.sql(features))
        ]
        return F.expr(" + ".join([*terms, double_sql(self.bias)]))

    def probability(self, features: Sequence[str]) -> Column:
        return sigmoid(self.margin(features))

    def coefficients(self, features: Sequence[str]) -> dict[str, float]:
        return {
            **dict(zip(features, self.weights.tolist(), strict=True)),
            "intercept": self.bias,
        }


def get_top_weights(
    features: Sequence[str], weights: np.ndarray, count: int = 5
) -> dict[str, float]:
    """Return the top ``count`` weights by feature name, in descending order of magnitude."""
    return {
        features[i]: float(weights[i])
        for i in np.argsort(-np.abs(weights), kind="stable")[:count]
    }


def cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return float(a @ b / norm_product) if norm_product else np.nan
