"""Readers and filters for the feature log (logged model inputs), shared by several groups of jobs.

A *valid* row has exactly eight finite features. Stage 'train' holds the earlier data and 'prod' the later data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywick.functions.numeric import all_finite, is_valid_vector
from tallywick.sources.tables import read_table

NUM_FEATURES = 8
FEATURES = [f"f{i}" for i in range(NUM_FEATURES)]
TRAIN, PROD = "train", "prod"


def with_features(log_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid rows and expand ``features`` into columns ``f0`` to ``f7``."""
    feature_exprs = [f"get(features, {i}) AS {name}" for i, name in enumerate(FEATURES)]
    return log_df.where(is_valid_vector("features", NUM_FEATURES)).selectExpr(
        "* EXCEPT (features)", *feature_exprs
    )


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(read_table(spark, data_dir, "feature_log"))


def read_regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows with a finite ``target``."""
    return read_valid_rows(spark, data_dir).where(all_finite(["target"]))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows where ``y_true`` is 0 or 1."""
    return read_valid_rows(spark, data_dir).where("y_true IN (0, 1)")


def read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows where ``y_true`` is 0 or 1 and the logged ``y_score`` is in [0, 1], without validating features."""
    return read_table(spark, data_dir, "feature_log").where(
        "y_true IN (0, 1) AND y_score BETWEEN 0 AND 1"
    )


def filter_by_stage(df: DataFrame, stage: str) -> DataFrame:
    return df.where(col("stage") == stage)
