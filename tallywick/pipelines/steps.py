"""Feature preprocessing stages. Each replaces its input columns and is fitted only on the rows passed to ``fit``."""

from __future__ import annotations

from collections.abc import Sequence
from types import SimpleNamespace
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tallywick.functions.columns import quoted
from tallywick.operators.cleaning import Fences, Imputer
from tallywick.operators.encoding import (
    MAX_ONE_HOT_LEVELS,
    OneHotEncoder,
    OrdinalEncoder,
)
from tallywick.operators.scaling import (
    Log1p,
    MinMaxScaler,
    RobustScaler,
    StandardScaler,
)
from tallywick.pipelines.persistence import FittedStage

_SCALERS = {
    "standard": StandardScaler(),
    "robust": RobustScaler(),
    "minmax": MinMaxScaler(),
    "clipped_minmax": MinMaxScaler(clip=True),
    "log1p": Log1p(),
}


class NamedParam(Param):
    """A ``Param`` named after the class attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class KeywordEstimator(Estimator, DefaultParamsWritable, DefaultParamsReadable):
    """An estimator whose params are passed as keyword arguments."""

    def __init__(self, **kwargs: Any):
        super().__init__()
        if unknown_params := sorted(name for name in kwargs if not self.hasParam(name)):
            raise TypeError(
                f"{type(self).__name__} has no setting {', '.join(unknown_params)}"
            )
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**kwargs)

    @property
    def settings(self) -> SimpleNamespace:
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )


class FittedStep(FittedStage):
    """Fitted stage for imputation, outlier capping, encoding or scaling."""

    state_types = (
        Imputer,
        Fences,
        OrdinalEncoder,
        OneHotEncoder,
        StandardScaler,
        RobustScaler,
        MinMaxScaler,
        Log1p,
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        self._require_columns(df)
        match self.fitted:
            case Fences():
                return self.fitted.cap(df)
            case OrdinalEncoder():
                return self.fitted.transform(df, keep_null=True)
            case Imputer() | OneHotEncoder():
                return self.fitted.transform(df)
        return self.fitted.transform(df, self.columns)


def array_to_columns(array_col: str, output_cols: Sequence[str]) -> SQLTransformer:
    """Build a stage that expands an array into one column per element. All are null on a length mismatch."""
    select_exprs = [
        f"if(array_size({quoted(array_col)}) = {len(output_cols)}, get({quoted(array_col)}, {i}), NULL) AS {quoted(name)}"
        for i, name in enumerate(output_cols)
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )


class ImputeMissing(KeywordEstimator):
    """Impute null, NaN and infinite values."""

    strategies = NamedParam("for each column 'mean', 'median' or 'mode'")

    def _fit(self, df: DataFrame) -> FittedStep:
        return FittedStep(
            Imputer.fit(df, self.settings.strategies), self.settings.strategies
        )


class CapOutliers(KeywordEstimator):
    """Clip numeric columns to Tukey's fences. Null and NaN map to null."""

    columns = NamedParam("the numeric columns")
    reach = NamedParam(
        "how many interquartile ranges the fences lie beyond the quartiles", 1.5
    )

    def _fit(self, df: DataFrame) -> FittedStep:
        return FittedStep(
            Fences.fit(df, self.settings.columns, self.settings.reach),
            self.settings.columns,
        )


class EncodeOrdinal(KeywordEstimator):
    """Encode strings as indices into the fitted categories, with no limit on cardinality.

    Unseen categories map to -1, and nulls are preserved.
    """

    columns = NamedParam("the text columns")

    def _fit(self, df: DataFrame) -> FittedStep:
        return FittedStep(
            OrdinalEncoder.fit(df, self.settings.columns), self.settings.columns
        )


class EncodeOneHot(KeywordEstimator):
    """Replace each string column with one 0/1 indicator column, ``<column>_<level>``, per fitted category."""

    columns = NamedParam("the text columns")
    drop_first = NamedParam(
        "whether the first level of each column goes without a dummy", False
    )
    max_levels = NamedParam(
        "more levels than these in all are refused", MAX_ONE_HOT_LEVELS
    )

    def _fit(self, df: DataFrame) -> FittedStep:
        return FittedStep(
            OneHotEncoder.fit(df, **vars(self.settings)), self.settings.columns
        )


class ScaleFeatures(KeywordEstimator):
    """Scale numeric columns, preserving nulls."""

    columns = NamedParam("the numeric columns")
    method = NamedParam(f"one of {', '.join(_SCALERS)}", "standard")

    def _fit(self, df: DataFrame) -> FittedStep:
        return FittedStep(
            _SCALERS[self.settings.method].fit(df, self.settings.columns),
            self.settings.columns,
        )
