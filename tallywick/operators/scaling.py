"""Feature transforms that are fitted once on training data, saved as JSON and applied as a projection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from tallywick.functions.columns import double_sql, quoted
from tallywick.operators.quantiles import quantiles
from tallywick.sources.files import read_json, write_json

MIN_DIVISOR = 1e-12


def safe_divisor(scale: np.ndarray, eps: float = MIN_DIVISOR) -> np.ndarray:
    """Replace ``scale`` values below ``eps`` with 1, so that constant features are only shifted."""
    return np.where(scale >= eps, scale, 1.0)


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], *agg_funcs: str
) -> np.ndarray:
    """Return column statistics with shape ``(len(agg_funcs), len(columns))``. Empty input yields zeros."""
    agg_exprs = [
        f"array({', '.join(f'{func}(double({quoted(name)}))' for name in columns)})"
        for func in agg_funcs
    ]
    return np.nan_to_num(np.array(df.selectExpr(*agg_exprs).first(), dtype=float))


def _build_scaling_sql(
    columns: Sequence[str], centres: Sequence[float], divisors: Sequence[float]
) -> dict[str, str]:
    return {
        name: f"(({quoted(name)} - {double_sql(centre)}) / {double_sql(divisor)})"
        for name, centre, divisor in zip(columns, centres, divisors, strict=True)
    }


@dataclass(frozen=True, kw_only=True)
class TransformStep:
    """A transform over a fixed number of features. ``fit`` returns a fitted copy; ``transform`` never refits."""

    n_features: int | None = None
    per_feature: ClassVar[tuple[str, ...]] = ()

    def fit(self, df: DataFrame, columns: Sequence[str]) -> TransformStep:
        fitted_params = {
            name: values.tolist()
            for name, values in zip(self.per_feature, self._learn(df, columns))
        }
        return replace(self, n_features=len(columns), **fitted_params)

    def transform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        self.check(len(columns))
        return df.withColumns(
            {name: expr(sql) for name, sql in self._sql(columns).items()}
        )

    def check(self, n_features: int) -> None:
        """Validate that the step was fitted for ``n_features`` features and that its fitted parameters are finite."""
        fitted_params = [getattr(self, name) for name in self.per_feature]
        if self.n_features is None or any(values is None for values in fitted_params):
            raise ValueError(f"{type(self).__name__} is not fitted")
        if any(
            count != n_features for count in (self.n_features, *map(len, fitted_params))
        ):
            raise ValueError(
                f"{type(self).__name__} was not fitted for {n_features} features"
            )
        if not np.isfinite(np.array(fitted_params, dtype=float)).all():
            raise ValueError(f"{type(self).__name__} holds numbers that are not finite")

    def _learn(self, df: DataFrame, columns: Sequence[str]) -> Sequence[np.ndarray]:
        """Compute the fitted values of the ``per_feature`` fields."""
        raise NotImplementedError

    def _sql(self, columns: Sequence[str]) -> dict[str, str]:
        """Return a SQL expression for each column that the step transforms."""
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class StandardScaler(TransformStep):
    """Standardize features as ``(x - mean) / stddev``, using the population standard deviation."""

    eps: float = MIN_DIVISOR
    mu: Sequence[float] | None = None
    sigma: Sequence[float] | None = None
    per_feature = ("mu", "sigma")

    def _learn(self, df: DataFrame, columns: Sequence[str]) -> Sequence[np.ndarray]:
        mean, stddev = _compute_column_stats(df, columns, "avg", "stddev_pop")
        return mean, safe_divisor(stddev, self.eps)

    def _sql(self, columns: Sequence[str]) -> dict[str, str]:
        return _build_scaling_sql(columns, self.mu, self.sigma)


@dataclass(frozen=True, kw_only=True)
class RobustScaler(TransformStep):
    """Scale features as ``(x - median) / range``, using the range between percentiles ``q_low`` and ``q_high``."""

    q_low: float = 25.0
    q_high: float = 75.0
    eps: float = MIN_DIVISOR
    median: Sequence[float] | None = None
    iqr: Sequence[float] | None = None
    per_feature = ("median", "iqr")

    def _learn(self, df: DataFrame, columns: Sequence[str]) -> Sequence[np.ndarray]:
        if not 0 <= self.q_low < self.q_high <= 100:
            raise ValueError("percentiles must satisfy 0 <= q_low < q_high <= 100")
        low, median, high = np.nan_to_num(
            quantiles(df, columns, [self.q_low / 100, 0.5, self.q_high / 100])
        )
        return median, safe_divisor(high - low, self.eps)

    def _sql(self, columns: Sequence[str]) -> dict[str, str]:
        return _build_scaling_sql(columns, self.median, self.iqr)


@dataclass(frozen=True, kw_only=True)
class MinMaxScaler(TransformStep):
    """Scale features as ``(x - min) / (max - min)``, clipping the result to [0, 1] if ``clip`` is set."""

    clip: bool = False
    eps: float = MIN_DIVISOR
    min: Sequence[float] | None = None
    max: Sequence[float] | None = None
    scale: Sequence[float] | None = None
    per_feature = ("min", "max", "scale")

    def outside(self, columns: Sequence[str]) -> list[Column]:
        """Return an out-of-range flag per input column: 1 if the scaled value is outside [0, 1], otherwise 0."""
        scaled_exprs = _build_scaling_sql(columns, self.min, self.scale).values()
        return [expr(f"int({sql} NOT BETWEEN 0D AND 1D)") for sql in scaled_exprs]

    def _learn(self, df: DataFrame, columns: Sequence[str]) -> Sequence[np.ndarray]:
        low, high = _compute_column_stats(df, columns, "min", "max")
        return low, high, safe_divisor(high - low, self.eps)

    def _sql(self, columns: Sequence[str]) -> dict[str, str]:
        scaled_exprs = _build_scaling_sql(columns, self.min, self.scale)
        if not self.clip:
            return scaled_exprs
        return {
            name: f"nvl2({quoted(name)}, least(greatest({sql}, 0D), 1D), NULL)"
            for name, sql in scaled_exprs.items()
        }


class ClipCounter:
    """Count values outside the training range during the scaling pass, without an extra scan.

    Counts accumulate across all observed DataFrames. Read them only after each DataFrame has been written or
    otherwise fully materialized, because reading blocks until then.
    """

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(
        self, df: DataFrame, scaler: MinMaxScaler, columns: Sequence[str]
    ) -> DataFrame:
        """Attach an observation to ``df`` without changing its rows. Call this before applying ``scaler``."""
        self._observations.append(Observation())
        counts = [
            count_if(flag == 1).alias(name)
            for name, flag in zip(columns, scaler.outside(columns))
        ]
        return df.observe(self._observations[-1], *counts)

    @property
    def by_column(self) -> dict[str, int]:
        totals = Counter()
        for observation in self._observations:
            totals.update(observation.get)
        return dict(totals)

    @property
    def total(self) -> int:
        return sum(self.by_column.values())


@dataclass(frozen=True, kw_only=True)
class Log1p(TransformStep):
    """``ln(1 + x)`` of the features at the positions ``columns``, by default all. A negative input is an error.

    With ``allow_shift``, ``shift_value`` is added to ``x`` first.
    """

    columns: Sequence[int] | None = None
    allow_shift: bool = False
    shift_value: float = 0.0

    @property
    def _shift(self) -> float:
        return self.shift_value if self.allow_shift else 0.0

    def _chosen(self, columns: Sequence[str]) -> list[str]:
        indices = range(len(columns)) if self.columns is None else self.columns
        if len(set(indices)) < len(indices) or not all(
            0 <= i < len(columns) for i in indices
        ):
            raise ValueError(f"positions must be distinct and below {len(columns)}")
        return [columns[i] for i in indices]

    def _learn(self, df: DataFrame, columns: Sequence[str]) -> Sequence[np.ndarray]:
        if (
            _compute_column_stats(df, self._chosen(columns), "min") + self._shift < 0
        ).any():
            raise ValueError("negative input to the log transform")
        return ()

    def _sql(self, columns: Sequence[str]) -> dict[str, str]:
        shifted_exprs = {
            name: f"{quoted(name)} + {double_sql(self._shift)}"
            for name in self._chosen(columns)
        }
        error_sql = "raise_error('negative input to the log transform')"
        return {
            name: f"if({sql} < 0, {error_sql}, log1p({sql}))"
            for name, sql in shifted_exprs.items()
        }


# Type tags used in the serialized format. A step's remaining keys are its field names.
_CHAIN_TAG = "Pipeline"
_STEP_TAGS = {
    "StandardScalerSafe": StandardScaler,
    "RobustScalerSafe": RobustScaler,
    "MinMaxSafe": MinMaxScaler,
    "Log1pSafe": Log1p,
}


@dataclass(frozen=True)
class TransformChain:
    """A sequence of steps over the same ``columns``, each fitted on the output of the previous step.

    Null, NaN or infinite input fails the job during both fitting and transforming.
    """

    columns: Sequence[str]
    steps: Sequence[TransformStep]

    def fit(self, train: DataFrame) -> TransformChain:
        fitted_steps = []
        current_df = self._guarded(train)
        for step in self.steps:
            fitted_steps.append(step.fit(current_df, self.columns))
            current_df = fitted_steps[-1].transform(current_df, self.columns)
        return replace(self, steps=fitted_steps)

    def transform(
        self, df: DataFrame, clip_counter: ClipCounter | None = None
    ) -> DataFrame:
        """Replace the columns with their transformed values. ``clip_counter`` observes every step that clips."""
        current_df = self._guarded(df)
        for step in self.steps:
            step.check(len(self.columns))
            if clip_counter and isinstance(step, MinMaxScaler) and step.clip:
                current_df = clip_counter.watch(current_df, step, self.columns)
            current_df = step.transform(current_df, self.columns)
        return current_df

    def to_dict(self) -> dict[str, Any]:
        tags = {step_type: tag for tag, step_type in _STEP_TAGS.items()}
        for step in self.steps:
            step.check(len(self.columns))
        return {
            "type": _CHAIN_TAG,
            "steps": [
                {"type": tags[type(step)], **asdict(step)} for step in self.steps
            ],
        }

    @classmethod
    def from_dict(
        cls, serialized: Mapping[str, Any], columns: Sequence[str]
    ) -> TransformChain:
        """Deserialize a chain for ``columns``, whose length must match the fitted feature count."""
        if serialized.get("type") != _CHAIN_TAG:
            raise ValueError(f"unknown type tag {serialized.get('type')!r}")
        steps = []
        for entry in serialized["steps"]:
            step_type = _STEP_TAGS.get(entry.get("type"))
            if step_type is None:
                raise ValueError(f"unknown type tag {entry.get('type')!r}")
            steps.append(
                step_type(
                    **{
                        field.name: entry[field.name]
                        for field in fields(step_type)
                        if field.name in entry
                    }
                )
            )
            steps[-1].check(len(columns))
        return cls(columns, steps)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, self.to_dict())

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> TransformChain:
        return cls.from_dict(read_json(spark, path), columns)

    def _guarded(self, df: DataFrame) -> DataFrame:
        # One check per row keeps the generated code small. Adding its result makes every column depend on it.
        zero_sql = " + ".join(f"{quoted(name)} * 0D" for name in self.columns)
        validated_df = df.withColumn(
            "_zero",
            expr(f"if({zero_sql} = 0, 0D, raise_error('a feature is not finite'))"),
        )
        return validated_df.withColumns(
            {name: expr(f"{quoted(name)} + _zero") for name in self.columns}
        ).drop("_zero")
