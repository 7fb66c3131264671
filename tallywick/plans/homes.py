"""Exploratory analysis and price regression for home sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallywick.functions.numeric import all_finite
from tallywick.models.linear import Scaling
from tallywick.models.regression import get_feature_moments, fit_least_squares
from tallywick.operators.cleaning import Fences, deduplicate_by_content
from tallywick.operators.evaluation import regression_metrics
from tallywick.operators.moments import compute_moments
from tallywick.operators.profiling import correlations, densities, describe, histograms
from tallywick.operators.selection import screen_regressors, simple_regressions
from tallywick.operators.splits import TRAIN, filter_split, with_holdout
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "correlation_matrix",
    "density_curves",
    "home_price_lines",
    "home_price_regression",
    "numeric_histograms",
    "regression_feature_screen",
    "summary_statistics",
]

HOME_FEATURES = ["living_area", "bathrooms", "bedrooms", "lot_size", "age", "fireplace"]
NUMERIC_COLUMNS = ["price", *HOME_FEATURES]


def _read_clean_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_content(
        read_table(spark, data_dir, "homes").where(all_finite(NUMERIC_COLUMNS)),
        "row_no",
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column: count, central tendency, dispersion, exact quartiles and mode."""
    return describe(read_table(spark, data_dir, "homes"), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns using pairwise-complete rows."""
    return correlations(read_table(spark, data_dir, "homes"), NUMERIC_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return histograms(read_table(spark, data_dir, "homes"), NUMERIC_COLUMNS, bins)


def density_curves(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Estimate a smooth density curve for each numeric column."""
    return densities(read_table(spark, data_dir, "homes"), NUMERIC_COLUMNS, points)


def regression_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features by F-statistic against price and variance inflation factor, using complete, deduplicated rows."""
    return screen_regressors(_read_clean_homes(spark, data_dir), HOME_FEATURES, "price")


def home_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of price on each feature, and return its slope, intercept and R2."""
    return simple_regressions(
        read_table(spark, data_dir, "homes"), HOME_FEATURES, "price"
    )


def home_price_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress price on five features, and return a prediction and residual for each complete, deduplicated row.

    Outlier bounds, scaling and the model are fitted on the training set only. Reports the coefficients and the
    error metrics for both the training set and the 20% holdout.
    """
    capped_cols = ["living_area", "bathrooms", "bedrooms", "age"]
    feature_cols = [*capped_cols, "fireplace"]
    homes_df = with_holdout(checkpoint(_read_clean_homes(spark, data_dir)), ["row_no"])
    homes_df = Fences.fit(filter_split(homes_df, TRAIN), capped_cols).cap(homes_df)
    train_moments = compute_moments(
        filter_split(homes_df, TRAIN), [*feature_cols, "price"]
    )
    scaling = Scaling.standard(
        get_feature_moments(train_moments),
        only=[name in ("living_area", "age") for name in feature_cols],
    )
    model = fit_least_squares(train_moments, scaling)
    scored_df = homes_df.select(
        "row_no", "split", "price", model.margin(feature_cols).alias("prediction")
    )
    metrics = regression_metrics(
        scored_df, "price", "prediction", len(feature_cols), by=["split"]
    ).collect()
    output = JobOutput(spark, "home_price_regression", output_dir)
    output.report(
        coefficients=model.coefficients(feature_cols),
        errors={row.split: row for row in metrics},
    )
    return scored_df.withColumn("residual", expr("price - prediction"))
