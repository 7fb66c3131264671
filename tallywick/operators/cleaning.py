"""Handle missing values, duplicate rows, numeric parse errors and outliers. Both null and NaN count as missing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tallywick.functions.columns import (
    as_column,
    as_columns,
    double_sql,
    holds,
    quoted,
    sort_key,
)
from tallywick.functions.numeric import finite, is_finite
from tallywick.functions.text import parse_double
from tallywick.operators.quantiles import quantiles
from tallywick.operators.reshaping import columns_of_kind, melt_finite, melt
from tallywick.session import run_concurrently

ImputeStrategy = Literal["mean", "median", "mode"]


def _missing_predicates_sql(
    df: DataFrame, columns: Sequence[str] | None
) -> dict[str, str]:
    float_cols = columns_of_kind(df, "floating")
    return {
        name: (
            f"isnull(nanvl({quoted(name)}, NULL))"
            if name in float_cols
            else f"isnull({quoted(name)})"
        )
        for name in columns or df.columns
    }


def nan_to_null(df: DataFrame) -> DataFrame:
    float_cols = columns_of_kind(df, "floating")
    return df.withColumns(
        {
            name: expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
            for name in float_cols
        }
    )


def finite_or_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {name: finite(name) for name in columns_of_kind(df, "floating")}
    )


def has_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with a missing value in any of ``columns`` (all columns by default)."""
    return expr(" OR ".join(_missing_predicates_sql(df, columns).values()))


def missing_columns(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return the comma-separated names of the columns with missing values in each row, in column order."""
    return concat_ws(
        ",",
        *[
            when(expr(predicate), name)
            for name, predicate in _missing_predicates_sql(df, columns).items()
        ],
    )


def missing_counts_agg(
    df: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> Column:
    """Build an aggregate struct of missing-value counts per column, optionally weighted by the ``weight`` column."""
    weight_sql = quoted(weight) if weight else "1"
    predicates = _missing_predicates_sql(df, columns)
    fields = [
        f"coalesce(sum(if({predicate}, {weight_sql}, 0)), 0) AS {quoted(name)}"
        for name, predicate in predicates.items()
    ]
    return expr(f"struct({', '.join(fields)})")


def count_missing(df: DataFrame) -> dict[str, int]:
    """Count the missing values in each column."""
    return df.agg(missing_counts_agg(df)).first()[0].asDict()


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Null and NaN are treated as equal."""
    return (
        nan_to_null(df)
        .groupBy(as_columns(df.columns))
        .agg(F.count("*").alias("copies"))
    )


def summarise_quality(counts_df: DataFrame) -> dict[str, Any]:
    """Count total rows, duplicate rows and missing values per column from the output of ``count_row_occurrences``."""
    summary_df = counts_df.agg(
        expr("coalesce(sum(copies), 0) AS rows"),
        expr("coalesce(sum(copies - 1), 0) AS repeated_rows"),
        missing_counts_agg(counts_df.drop("copies"), weight="copies").alias("missing"),
    )
    return summary_df.first().asDict(recursive=True)


def deduplicate_by_content(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the row with the smallest key."""
    content_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(as_columns(content_cols))
        .agg(F.min(as_column(key)).alias(key))
        .select(as_columns(df.columns))
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return the mode of each string or numeric column, or ``None`` if it is empty. Ties go to the smallest value."""
    numeric_cols = [name for name in columns if name in columns_of_kind(df, "numeric")]
    string_cols = [name for name in columns if name not in numeric_cols]
    mode_by_column = dict.fromkeys(columns)
    for names in filter(None, (numeric_cols, string_cols)):
        melted_df = (
            melt_finite(df, names)
            if names is numeric_cols
            else melt(df, names, as_type="string").dropna()
        )
        mode_agg = min_by("value", sort_key([-col("count"), "value"]))
        rows = (
            melted_df.groupBy("feature", "value")
            .count()
            .groupBy("feature")
            .agg(mode_agg)
            .collect()
        )
        mode_by_column.update({names[feature]: value for feature, value in rows})
    return mode_by_column


def _compute_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return dict(zip(columns, df.agg(*[avg(finite(name)) for name in columns]).first()))


def _compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    (medians,) = quantiles(df, columns, [0.5]).tolist()
    return {
        name: None if np.isnan(median) else median
        for name, median in zip(columns, medians)
    }


@dataclass(frozen=True)
class Imputer:
    """Fitted fill values per column. Non-finite numbers count as missing, and all-missing columns stay null."""

    fills: Mapping[str, Any]
    strategies: Mapping[str, ImputeStrategy]

    @classmethod
    def fit(cls, df: DataFrame, strategies: Mapping[str, ImputeStrategy]) -> Imputer:
        stat_fns = {"mean": _compute_means, "median": _compute_medians, "mode": modes}
        cols_by_strategy = defaultdict(list)
        for name, strategy in strategies.items():
            if strategy not in stat_fns:
                raise ValueError(f"unknown strategy {strategy!r} for {name}")
            cols_by_strategy[strategy].append(name)
        results = run_concurrently(
            df.sparkSession,
            *[
                partial(stat_fns[stat], df, names)
                for stat, names in cols_by_strategy.items()
            ],
        )
        return cls(
            {
                name: value
                for fill_values in results
                for name, value in fill_values.items()
            },
            strategies,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Mode imputation preserves the column type; mean and median produce doubles."""
        float_cols = columns_of_kind(df, "floating")
        imputed_cols = {}
        for name, fill_value in self.fills.items():
            data_type = (
                df.schema[name].dataType
                if self.strategies[name] == "mode"
                else "double"
            )
            valid_value = finite(name) if name in float_cols else as_column(name)
            imputed_cols[name] = coalesce(valid_value, lit(fill_value).cast(data_type))
        return df.withColumns(imputed_cols)


def _unparseable_value(name: str) -> Column:
    """Return the value as a string if it is non-empty and cannot be parsed as a number, otherwise null."""
    return when(
        (as_column(name).cast("string") != "") & parse_double(name).isNull(),
        as_column(name).cast("string"),
    )


def count_parse_errors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-missing (``present``) and unparseable (``not_numeric``) values in each string column.

    ``example`` is the first unparseable value in sort order. Empty strings and nulls both count as missing.
    """
    counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(as_column(name).cast("string") != "").alias("present"),
            F.count(_unparseable_value(name)).alias("not_numeric"),
            F.min(_unparseable_value(name)).alias("example"),
        )
        for name in columns
    ]
    array_type = "array<struct<column_name: string, present: bigint, not_numeric: bigint, example: string>>"
    return df.agg(array(counts).cast(array_type).alias("counts")).select(
        inline("counts")
    )


def to_numeric(
    df: DataFrame,
    columns: Sequence[str],
    errors: Literal["coerce", "ignore"] = "coerce",
) -> DataFrame:
    """Convert columns to doubles. ``coerce`` sets unparseable values to null; ``ignore`` skips columns with any."""
    if errors not in ("coerce", "ignore"):
        raise ValueError(f"unknown way to treat errors: {errors!r}")
    if errors == "ignore" and columns:
        error_counts = df.agg(
            *[F.count(_unparseable_value(name)) for name in columns]
        ).first()
        columns = [name for name, count in zip(columns, error_counts) if not count]
    return df.withColumns({name: parse_double(name) for name in columns})


@dataclass(frozen=True)
class Fences:
    """Tukey's outlier fences per column: ``q1 - reach * IQR`` and ``q3 + reach * IQR``."""

    columns: Sequence[str]
    q1: np.ndarray
    q3: np.ndarray
    reach: float = 1.5

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        reach: float = 1.5,
        exact: bool = True,
    ) -> Fences:
        return cls(columns, *quantiles(df, columns, [0.25, 0.75], exact), reach)

    @property
    def lower(self) -> np.ndarray:
        return self.q1 - self.reach * (self.q3 - self.q1)

    @property
    def upper(self) -> np.ndarray:
        return self.q3 + self.reach * (self.q3 - self.q1)

    def is_outlier(self, name: str) -> Column:
        """Return a predicate for values strictly outside the fences. Missing values are not outliers."""
        value, lower, upper = self._sql(name)
        return holds(expr(f"{value} NOT BETWEEN {lower} AND {upper}"))

    def capped(self, name: str) -> Column:
        """Return the value as a double, clipped to the fences. Missing values become null."""
        value, lower, upper = self._sql(name)
        return expr(
            f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"
        )

    def cap(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.capped(name) for name in self.columns})

    def _sql(self, name: str) -> tuple[str, str, str]:
        index = self.columns.index(name)
        return (
            f"nanvl(double({quoted(name)}), NULL)",
            double_sql(self.lower[index]),
            double_sql(self.upper[index]),
        )


def find_invalid_training_rows(
    df: DataFrame, features: str, num_features: int, label: str | None = None
) -> DataFrame:
    """Return the rows that are invalid for training, with the first failed check in ``problem``.

    The checks are, in order: ``no_features``, ``wrong_width``, ``not_finite`` and ``bad_label`` (neither 0 nor 1).
    ``width`` is the length of the feature array, and ``first_bad_feature`` is the index of its first non-finite value.
    """
    vector = as_column(features)
    first_invalid_idx = (
        array_position(F.transform(vector, lambda value: is_finite(value)), False).cast(
            "int"
        )
        - 1
    )
    failure_reason = (
        when(vector.isNull(), "no_features")
        .when(array_size(vector) != num_features, "wrong_width")
        .when(first_invalid_idx >= 0, "not_finite")
    )
    if label:
        failure_reason = failure_reason.when(
            ~holds(as_column(label).isin(0, 1)), "bad_label"
        )
    invalid_df = df.withColumn("problem", failure_reason).where("problem IS NOT NULL")
    return invalid_df.withColumns(
        {
            "width": array_size(vector),
            "first_bad_feature": when(
                col("problem") == "not_finite", first_invalid_idx
            ),
        }
    )
