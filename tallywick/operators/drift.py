"""Feature drift detection between training and production data. Results are keyed by ``feature``, the feature index."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    log,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallywick.functions.columns import (
    as_column,
    as_columns,
    double_sql,
    number_at,
    quoted,
)
from tallywick.operators.bounded import create_local_dataframe
from tallywick.operators.joins import join_on
from tallywick.operators.quantiles import quantiles_by_group
from tallywick.operators.reshaping import melt_finite, melt
from tallywick.operators.scaling import StandardScaler, safe_divisor

_BIN_EDGE_EPSILON = 1e-12


def compute_feature_stats(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, population stddev, min, max and exact quartiles per feature and low-cardinality group."""
    stats_df = (
        melt_finite(df, features, by)
        .groupBy(*as_columns(by), "feature")
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean"),
            expr("stddev_pop(value) AS std_dev"),
            expr("min(value) AS minimum"),
            expr("max(value) AS maximum"),
        )
    )
    rows = [
        (*group, feature, *quartiles)
        for group, group_quantiles in quantiles_by_group(
            df, features, [0.25, 0.5, 0.75], by
        ).items()
        for feature, quartiles in enumerate(group_quantiles.T.tolist())
    ]
    schema = stats_df.select(
        *as_columns(by),
        "feature",
        *[col("mean").alias(q) for q in ("q25", "q50", "q75")],
    ).schema
    quartiles = broadcast(create_local_dataframe(df.sparkSession, rows, schema))
    return join_on(
        stats_df, quartiles, [*by, "feature"], "inner", null_safe=True
    ).select(
        *as_columns(by),
        "feature",
        "n",
        "mean",
        "std_dev",
        "minimum",
        "q25",
        "q50",
        "q75",
        "maximum",
    )


def detect_mean_shift(
    df: DataFrame,
    features: Sequence[str],
    baseline: StandardScaler,
    by: Sequence[str] = (),
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute each feature's mean shift, in baseline standard deviations, and its stddev ratio to the baseline.

    Uses a single aggregation, so ``df`` may be a streaming DataFrame.
    """
    baseline.check(len(features))
    baseline_std = number_at(baseline.sigma, "feature")
    shifts_df = (
        melt(df, features, by)
        .groupBy(*as_columns(by), "feature")
        .agg(
            count("value").alias("n"),
            ((avg("value") - number_at(baseline.mu, "feature")) / baseline_std).alias(
                "mean_z"
            ),
            (stddev_pop("value") / baseline_std).alias("std_ratio"),
        )
    )
    return shifts_df.withColumn("shifted", F.abs("mean_z") >= z_threshold)


def count_range_violations(
    df: DataFrame,
    features: Sequence[str],
    lower_bounds: Sequence[float],
    upper_bounds: Sequence[float],
) -> DataFrame:
    """Count each feature's non-null values (``seen``) and those strictly ``below`` and ``above`` its bounds.

    ``df`` may be a streaming DataFrame. Returns one row per feature, even for empty input.
    """
    count_exprs = [
        f"struct({i} AS feature, count({quoted(name)}) AS seen, count_if({quoted(name)} < {double_sql(low)}) AS below, "
        f"count_if({quoted(name)} > {double_sql(high)}) AS above)"
        for i, (name, low, high) in enumerate(
            zip(features, lower_bounds, upper_bounds, strict=True)
        )
    ]
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counters").select(
        inline("counters")
    )


def build_drift_report(
    df: DataFrame,
    features: Sequence[str],
    is_production: Column,
    edges: np.ndarray,
    floor: float = 1e-6,
    z_threshold: float = 3.0,
    **flags: Sequence[Column],
) -> DataFrame:
    """Compare production rows with the remaining (training) rows in one pass, returning one row per feature.

    Reports ``mean_z``, ``std_ratio`` and ``shifted`` as in ``detect_mean_shift``, plus the population stability
    index (``psi``) over the bins defined by ``edges``, which has one column per feature. Bin proportions are clipped
    to at least ``floor``. Production values outside all bins could mask drift, so they are counted as ``unbinned``.
    Each entry in ``flags`` supplies one condition per feature and adds a count of matching production rows.
    Drift metrics are null if either dataset is empty.
    """
    binned_df = _melt_and_bin(
        df, features, edges, is_production.alias("production"), flags
    )
    stats_df = binned_df.groupBy("feature", "production").agg(
        *_distribution_aggregates(len(edges) - 1, flags)
    )
    stats_by_key = {(row.feature, row.production): row for row in stats_df.collect()}

    def compute_drift_metrics(train: Row | None, production: Row | None) -> tuple:
        if not (train and production):
            return (None,) * 4
        train_std = float(safe_divisor(train.deviation))
        mean_z = (production.mean - train.mean) / train_std
        p, q = (
            np.maximum(np.divide(row.counts, max(sum(row.counts), 1)), floor)
            for row in (production, train)
        )
        return (
            mean_z,
            production.deviation / train_std,
            abs(mean_z) >= z_threshold,
            (p - q) @ np.log(p / q),
        )

    report = []
    for feature in range(len(features)):
        train, production = stats_by_key.get((feature, False)), stats_by_key.get(
            (feature, True)
        )
        counts = [
            production[name] if production else 0 for name in ("unbinned", *flags)
        ]
        report.append((feature, *compute_drift_metrics(train, production), *counts))
    schema = "feature int, mean_z double, std_ratio double, shifted boolean, psi double, unbinned bigint"
    return create_local_dataframe(
        df.sparkSession,
        report,
        ", ".join([schema, *(f"{flag} bigint" for flag in flags)]),
    )


@dataclass(frozen=True)
class DriftBaseline:
    """Precomputed training statistics for evaluating the ``build_drift_report`` metrics on new data.

    ``edges`` holds one list per bin edge and ``shares`` one list of proportions per bin, each with one entry per
    feature. If the training data is empty, the statistics are ``None`` and the drift metrics are null.
    """

    mean: Sequence[float | None]
    deviation: Sequence[float | None]
    edges: Sequence[Sequence[float]]
    shares: Sequence[Sequence[float | None]]
    floor: float = 1e-6

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        edges: np.ndarray,
        floor: float = 1e-6,
    ) -> DriftBaseline:
        binned_df = _melt_and_bin(train, features, edges, lit(0), {})
        stats = sorted(
            binned_df.groupBy("feature")
            .agg(*_distribution_aggregates(len(edges) - 1))
            .collect()
        )
        if not stats:
            null_stats = [None] * len(features)
            return cls(
                null_stats,
                null_stats,
                edges.tolist(),
                [null_stats] * (len(edges) - 1),
                floor,
            )
        _, mean, std, counts, _ = map(np.array, zip(*stats))
        proportions = np.maximum(counts.T / np.maximum(counts.sum(axis=1), 1), floor)
        return cls(
            mean.tolist(),
            safe_divisor(std).tolist(),
            edges.tolist(),
            proportions.tolist(),
            floor,
        )

    def compare(
        self,
        df: DataFrame,
        features: Sequence[str],
        by: str,
        z_threshold: float = 3.0,
        **flags: Sequence[Column],
    ) -> DataFrame:
        """Compute the row count ``n`` and the ``build_drift_report`` metrics per ``by`` group and feature.

        Uses a single aggregation, so ``df`` may be a streaming DataFrame.
        """
        binned_df = _melt_and_bin(
            df, features, np.array(self.edges), as_column(by), flags
        )
        stats_df = binned_df.groupBy(as_column(by), "feature").agg(
            *_distribution_aggregates(len(self.shares), flags)
        )
        n_binned = expr("aggregate(counts, 0L, (a, b) -> a + b)")
        train_std = number_at(self.deviation, "feature")
        mean_z = (col("mean") - number_at(self.mean, "feature")) / train_std
        psi_terms = []
        for bin_index, proportions in enumerate(self.shares):
            p = greatest(
                try_divide(col("counts")[bin_index], n_binned), lit(self.floor)
            )
            psi_terms.append(
                (p - number_at(proportions, "feature"))
                * log(p / number_at(proportions, "feature"))
            )
        return stats_df.select(
            as_column(by),
            "feature",
            (n_binned + col("unbinned")).alias("n"),
            *flags,
            mean_z.alias("mean_z"),
            (col("deviation") / train_std).alias("std_ratio"),
            (F.abs(mean_z) >= z_threshold).alias("shifted"),
            sum(psi_terms).alias("psi"),
            "unbinned",
        )


def _melt_and_bin(
    df: DataFrame,
    features: Sequence[str],
    edges: np.ndarray,
    group: Column,
    flags: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with the group, ``value``, ``bin`` and flag columns."""
    increasing_edges = accumulate(
        edges, lambda prev, cuts: np.where(cuts > prev, cuts, prev + _BIN_EDGE_EPSILON)
    )
    lower, *inner_edges, upper = (
        number_at(cuts, "feature") for cuts in increasing_edges
    )
    value = col("value")
    bin_index = when(
        value.between(lower, upper),
        sum(((value >= edge).cast("int") for edge in inner_edges), lit(0)),
    )
    feature_structs = [
        struct(
            as_column(name).cast("double").alias("value"),
            *[conditions[i].alias(flag) for flag, conditions in flags.items()],
        )
        for i, name in enumerate(features)
    ]
    exploded_df = df.select(
        group, posexplode(array(feature_structs)).alias("feature", "cell")
    )
    return exploded_df.select("*", "cell.*").withColumn("bin", bin_index)


def _distribution_aggregates(n_bins: int, flags: Iterable[str] = ()) -> list[Column]:
    return [
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        expr(
            f"array({', '.join(f'count_if(bin = {i})' for i in range(n_bins))}) AS counts"
        ),
        count_if(isnull("bin")).alias("unbinned"),
        *[count_if(flag).alias(flag) for flag in flags],
    ]


def percentile_drift(train: np.ndarray, production: np.ndarray) -> float:
    """Return the mean absolute difference between two ``quantiles`` results for the same features."""
    return float(np.abs(train - production).mean())
