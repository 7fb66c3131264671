"""Validation, transformation and drift monitoring of logged features. Transforms are fitted on stage 'train'."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tallywick.models.density import dbscan
from tallywick.operators.cleaning import find_invalid_training_rows
from tallywick.operators.drift import build_drift_report, compute_feature_stats
from tallywick.operators.quantiles import quantiles
from tallywick.operators.scaling import (
    ClipCounter,
    Log1p,
    MinMaxScaler,
    RobustScaler,
    StandardScaler,
    TransformChain,
    safe_divisor,
)
from tallywick.plans.feature_log import (
    FEATURES,
    PROD,
    TRAIN,
    NUM_FEATURES,
    filter_by_stage,
    read_valid_rows,
    with_features,
)
from tallywick.sources.outputs import RESULT, JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "drift_monitoring_run",
    "feature_baseline_stats",
    "feature_matrix_validation",
    "input_anomaly_detection",
    "log_standardize_features",
    "robust_minmax_features",
]

INNER_DECILES = [i / 10 for i in range(1, 10)]


def _save_and_reload_chain(output: JobOutput, chain: TransformChain) -> TransformChain:
    """Save the chain to ``chain.json`` and return the reloaded copy."""
    chain.save(output.spark, output.path("chain.json"))
    return TransformChain.load(output.spark, output.path("chain.json"), FEATURES)


def fit_robust_minmax_chain(
    df: DataFrame, inner_probs: Sequence[float] = ()
) -> tuple[TransformChain, np.ndarray]:
    """Fit robust scaling followed by min-max scaling with clipping.

    Returns the chain and the scaled training quantiles at probabilities ``[0, *inner_probs, 1]``.
    Both steps are monotonic, so a single quantile computation on the raw features is enough to fit them.
    """
    raw_quantiles = quantiles(
        filter_by_stage(df, TRAIN), FEATURES, [0.25, 0.5, 0.75, 0, *inner_probs, 1]
    )
    q1, median, q3, *edges = np.nan_to_num(raw_quantiles)
    iqr = safe_divisor(q3 - q1)
    robust_edges = (np.array(edges) - median) / iqr
    scale = safe_divisor(robust_edges[-1] - robust_edges[0])
    minmax_params = {
        "min": robust_edges[0].tolist(),
        "max": robust_edges[-1].tolist(),
        "scale": scale.tolist(),
    }
    steps = [
        RobustScaler(n_features=NUM_FEATURES, median=median.tolist(), iqr=iqr.tolist()),
        MinMaxScaler(n_features=NUM_FEATURES, clip=True, **minmax_params),
    ]
    return TransformChain(FEATURES, steps), (robust_edges - robust_edges[0]) / scale


def _alias_features(prefix: str) -> list[str]:
    return [f"{name} AS {prefix}{i}" for i, name in enumerate(FEATURES)]


def feature_matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged rows that are invalid for fitting or transforming, each with its first failed validation rule."""
    invalid_df = find_invalid_training_rows(
        read_table(spark, data_dir, "feature_log"), "features", NUM_FEATURES, "y_true"
    )
    return invalid_df.select("row_id", "problem", "width", "first_bad_feature")


def feature_baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution statistics for each raw feature by stage, as the baseline for drift checks."""
    return compute_feature_stats(
        read_valid_rows(spark, data_dir), FEATURES, by=["stage"]
    )


def input_anomaly_detection(
    spark: SparkSession, data_dir: str, radius: float = 0.6, min_samples: int = 6
) -> DataFrame:
    """Cluster valid rows from both stages with DBSCAN on all eight features; anomalies get cluster -1.

    Features are standardised over all valid rows. A core point has at least ``min_samples`` points within ``radius``,
    including itself. An anomaly has no core point within ``radius``. The clustering is exact.
    """
    valid_df = read_valid_rows(spark, data_dir)
    scaled_df = StandardScaler().fit(valid_df, FEATURES).transform(valid_df, FEATURES)
    clusters_df = dbscan(scaled_df, FEATURES, "row_id", radius, min_samples)
    return valid_df.select("row_id", "stage", "feed").join(clusters_df, "row_id")


def log_standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply log1p to the skewed first feature and standardise all features, using a saved and reloaded chain.

    Reports the number of rows rejected as invalid or for a negative first feature, counted during the write.
    """
    output = JobOutput(spark, "log_standardize_features", output_dir)
    is_non_negative = col(FEATURES[0]) >= 0
    input_observation = Observation()
    accepted_observation = Observation()
    train_df = filter_by_stage(read_valid_rows(spark, data_dir), TRAIN).where(
        is_non_negative
    )
    chain = _save_and_reload_chain(
        output,
        TransformChain(FEATURES, [Log1p(columns=[0]), StandardScaler()]).fit(train_df),
    )
    input_df = read_table(spark, data_dir, "feature_log").observe(
        input_observation, count("*").alias("rows")
    )
    accepted_df = (
        with_features(input_df)
        .where(is_non_negative)
        .observe(accepted_observation, count("*").alias("rows"))
    )
    result_df = output.table(
        RESULT,
        chain.transform(accepted_df).selectExpr(
            "row_id", "stage", *_alias_features("z")
        ),
    )
    output.report(
        rejected_rows=input_observation.get["rows"] - accepted_observation.get["rows"]
    )
    return result_df


def robust_minmax_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply robust scaling (``r`` columns), then min-max scaling to [0, 1] (``m`` columns), using a reloaded chain.

    ``clipped_cells`` counts each row's values outside the training range. If ``output_dir`` is set, the result
    is written there, and per-feature clip counts for the report are collected in the same pass.
    """
    output = JobOutput(spark, "robust_minmax_features", output_dir)
    valid_df = read_valid_rows(spark, data_dir)
    robust_scaler, minmax_scaler = _save_and_reload_chain(
        output, fit_robust_minmax_chain(valid_df)[0]
    ).steps
    robust_df = robust_scaler.transform(valid_df, FEATURES).selectExpr(
        "*", *_alias_features("r")
    )
    clip_counter = ClipCounter()
    if output.is_named:
        robust_df = clip_counter.watch(robust_df, minmax_scaler, FEATURES)
    scaled_df = minmax_scaler.transform(
        robust_df.withColumn("clipped_cells", sum(minmax_scaler.outside(FEATURES))),
        FEATURES,
    )
    result_df = scaled_df.selectExpr(
        "row_id",
        "stage",
        *[f"r{i}" for i in range(NUM_FEATURES)],
        *_alias_features("m"),
        "clipped_cells",
    )
    if output.is_named:
        result_df = output.table(RESULT, result_df)
        output.report(clipped=clip_counter.by_column, clipped_total=clip_counter.total)
    return result_df


def drift_monitoring_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale both stages with a chain fitted on training rows, and measure each feature's drift in production.

    Returns the clip count, mean shift, standard deviation ratio and population stability index (PSI).
    The chain is saved, and the job fails if the reloaded chain produces different values.
    """
    valid_df = read_valid_rows(spark, data_dir).where(col("stage").isin(TRAIN, PROD))
    chain, bin_edges = fit_robust_minmax_chain(valid_df, INNER_DECILES)
    reloaded_cols, robust_cols = (
        [f"{prefix}{i}" for i in range(NUM_FEATURES)] for prefix in "ar"
    )
    reloaded_chain = replace(
        _save_and_reload_chain(
            JobOutput(spark, "drift_monitoring_run", output_dir), chain
        ),
        columns=reloaded_cols,
    )
    robust_scaler, minmax_scaler = chain.steps
    feature_copies_df = valid_df.selectExpr(
        "stage", *FEATURES, *_alias_features("a"), *_alias_features("r")
    )
    report_df = build_drift_report(
        robust_scaler.transform(
            reloaded_chain.transform(chain.transform(feature_copies_df)), robust_cols
        ),
        FEATURES,
        col("stage") == PROD,
        bin_edges,
        clipped=[flag == 1 for flag in minmax_scaler.outside(robust_cols)],
        differing=[
            col(name) != col(reloaded_name)
            for name, reloaded_name in zip(FEATURES, reloaded_cols)
        ],
    )
    if not report_df.where("differing > 0").isEmpty():
        raise ValueError("the reloaded chain gives other values than the fitted one")
    return report_df.select(
        "feature", "clipped", "mean_z", "std_ratio", "shifted", "psi", "unbinned"
    )
