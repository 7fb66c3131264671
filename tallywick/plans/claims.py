"""Predict attorney involvement in injury claims: model training, persistence and batch scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallywick.functions.numeric import all_finite
from tallywick.functions.recode import map_values
from tallywick.models.artifacts import load_scaled_model, save_scaled_model
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.logistic import (
    compute_block_moments,
    fit_logistic_models,
    build_logistic_problem,
)
from tallywick.operators.blocks import Blocks
from tallywick.operators.cleaning import Fences, Imputer, finite_or_null
from tallywick.operators.evaluation import overall_accuracy, predicted
from tallywick.operators.reshaping import columns_of_kind
from tallywick.operators.selection import anova_f
from tallywick.operators.splits import TEST, TRAIN, filter_split, with_holdout
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = ["claim_batch_scoring", "claim_model_training"]

FLAG_COLUMNS = ["clmsex", "clminsur", "seatbelt"]
CONTINUOUS_COLUMNS = ["clmage", "loss"]
FEATURE_COLUMNS = [*FLAG_COLUMNS, *CONTINUOUS_COLUMNS]
SEX_CODES = {"Male": 1, "Female": 0, "1": 1, "0": 0}


def _fit_logistic_model(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on standardised continuous features and unscaled binary flags."""
    with Blocks(train_df, FEATURE_COLUMNS, y="attorney") as blocks:
        scaling = Scaling.standard(
            *compute_block_moments(blocks),
            only=[name in CONTINUOUS_COLUMNS for name in FEATURE_COLUMNS],
        )
        return fit_logistic_models(blocks, [build_logistic_problem(scaling)])[0]


def _build_clip_bounds(
    flag_bound: float, continuous_bounds: Sequence[float]
) -> np.ndarray:
    return np.append(np.full(len(FLAG_COLUMNS), flag_bound), continuous_bounds)


def claim_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and deduplicate labelled claims, then train the attorney model and save it for scoring.

    The model and its scaler, including the outlier clipping bounds, are written to ``claim_model``. Reports the
    ANOVA F-statistic of each feature and the accuracy on a 15% holdout set.
    """
    output = JobOutput(spark, "claim_model_training", output_dir)
    valid_df = read_table(spark, data_dir, "claimants").where(
        expr("attorney IN (0, 1)") & all_finite(["loss"])
    )
    imputed_df = Imputer.fit(
        valid_df, {**dict.fromkeys(FLAG_COLUMNS, "mode"), "clmage": "median"}
    ).transform(valid_df)
    deduplicated_df = checkpoint(imputed_df.drop("casenum").distinct())
    claims_df = with_holdout(deduplicated_df, deduplicated_df.columns, test_share=0.15)
    fences = Fences.fit(filter_split(claims_df, TRAIN), CONTINUOUS_COLUMNS)
    train_df = fences.cap(filter_split(claims_df, TRAIN))
    model = _fit_logistic_model(train_df)
    clipped_scaling = replace(
        model.scaling,
        lower=_build_clip_bounds(-np.inf, fences.lower),
        upper=_build_clip_bounds(np.inf, fences.upper),
    )
    model = replace(model, scaling=clipped_scaling)
    save_scaled_model(spark, output.path("claim_model"), model, FEATURE_COLUMNS)

    scored_df = claims_df.withColumn("probability", model.probability(FEATURE_COLUMNS))
    output.report(
        feature_ranking=anova_f(train_df, FEATURE_COLUMNS, "attorney"),
        test_accuracy=lambda: overall_accuracy(
            filter_split(scored_df, TEST), "attorney", predicted("probability")
        ),
    )
    return scored_df


def score_claims(claims_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``probability`` and ``eligible`` using a saved model. ``clmsex`` also accepts 'Male' and 'Female'."""
    model, features = load_scaled_model(claims_df.sparkSession, model_dir)
    if "clmsex" in columns_of_kind(claims_df, "text"):
        claims_df = claims_df.withColumn("clmsex", map_values("clmsex", SEX_CODES))
    scored_df = finite_or_null(claims_df).withColumn(
        "probability", model.probability(features)
    )
    return scored_df.withColumn("eligible", col("probability") >= 0.5)


def claim_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every distinct claim, labelled or not, with a saved model, adding a probability and an eligibility flag.

    ``model_dir`` can point to a model saved by ``claim_model_training``. If it is omitted, a model is first
    fitted on the complete, labelled claims and saved. Claims with a missing feature get a null score.
    """
    claims_df = read_table(spark, data_dir, "claimants")
    if model_dir is None:
        model_dir = JobOutput(spark, "claim_batch_scoring", output_dir).path(
            "claim_model"
        )
        train_df = claims_df.where(
            expr("attorney IN (0, 1)") & all_finite(FEATURE_COLUMNS)
        )
        save_scaled_model(
            spark, model_dir, _fit_logistic_model(train_df), FEATURE_COLUMNS
        )
    return score_claims(
        finite_or_null(claims_df.drop("attorney")).distinct(), model_dir
    )
