"""Linear regression on the feature log. Fits and holdout errors are derived from moments computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallywick.models.artifacts import ServedModel
from tallywick.models.descent import (
    GradientDescentSettings,
    DivergenceError,
    fit_linear_gd,
)
from tallywick.models.linear import LinearModel, Scaling, get_top_weights
from tallywick.models.regression import (
    compare_models,
    cross_validate_elastic_net,
    cross_validate_ridge,
    elastic_net,
    get_feature_moments,
    fit_least_squares,
    mean_squared_error,
    fit_minimum_norm,
    penalty_path,
    r_squared,
    ridge,
)
from tallywick.models.tuning import HELD_OUT, best_position
from tallywick.operators.bounded import create_local_dataframe
from tallywick.operators.cleaning import Fences
from tallywick.operators.evaluation import with_normal_quantiles, regression_metrics
from tallywick.operators.moments import (
    Moments,
    leave_one_out_moments,
    compute_moments,
    compute_moments_by_group,
)
from tallywick.operators.profiling import histograms
from tallywick.operators.ranking import with_competition_rank
from tallywick.operators.splits import build_split_columns, folds, fraction_split
from tallywick.plans.feature_log import (
    FEATURES,
    PROD,
    TRAIN,
    NUM_FEATURES,
    filter_by_stage,
    read_regression_rows,
)
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput

__all__ = [
    "closed_form_vs_descent",
    "elastic_net_selection",
    "linear_descent_export",
    "linear_descent_history",
    "linear_feed_influence",
    "penalized_regression_fits",
    "regression_holdout_report",
    "residual_diagnostics",
    "residual_spread",
    "ridge_alpha_selection",
]

_COLUMNS = [*FEATURES, "target"]


def _build_standard_scaling(moments: Moments) -> Scaling:
    return Scaling.standard(get_feature_moments(moments))


def _to_indexed_dict(prefix: str, values: Sequence[float]) -> dict[str, float]:
    return {f"{prefix}{i}": value for i, value in enumerate(values)}


def _get_raw_coefficients(model: LinearModel) -> dict[str, float]:
    return {**_to_indexed_dict("w", model.raw_weights), "bias": model.raw_bias}


def _compute_train_moments(spark: SparkSession, data_dir: str) -> Moments:
    return compute_moments(
        filter_by_stage(read_regression_rows(spark, data_dir), TRAIN), _COLUMNS
    )


def _compute_fold_moments(
    spark: SparkSession, data_dir: str, fold_count: int
) -> tuple[list[Moments], Moments, Moments]:
    """Return the moments of each contiguous training fold, the full training set and the production set."""
    df = read_regression_rows(spark, data_dir).where(col("stage").isin(TRAIN, PROD))
    (fold_col,) = build_split_columns(
        filter_by_stage(df, TRAIN), [folds(col("row_id"), fold_count)]
    )
    moments = compute_moments_by_group(
        df, _COLUMNS, when(col("stage") == TRAIN, fold_col).otherwise(HELD_OUT)
    )
    fold_moments = [moments[i] for i in range(fold_count)]
    return fold_moments, sum(fold_moments[1:], fold_moments[0]), moments[HELD_OUT]


def _compute_production_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction = fit_least_squares(_compute_train_moments(spark, data_dir)).margin(
        FEATURES
    )
    scored_df = filter_by_stage(read_regression_rows(spark, data_dir), PROD).withColumn(
        "prediction", prediction
    )
    return checkpoint(
        scored_df.selectExpr("row_id", "prediction", "target - prediction AS residual")
    )


def regression_holdout_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares on standardised features, and return the coefficients and production error metrics.

    ``line_r2`` is the R2 of a baseline using only the first feature. Reports the weight norm and five largest weights.
    """
    df = read_regression_rows(spark, data_dir)
    moments = compute_moments_by_group(df, _COLUMNS, "stage")
    model = fit_least_squares(moments[TRAIN], _build_standard_scaling(moments[TRAIN]))
    baseline_model = fit_least_squares(moments[TRAIN].select([0, -1]))
    metrics = (
        regression_metrics(
            filter_by_stage(df, PROD), "target", model.margin(FEATURES), NUM_FEATURES
        )
        .drop("n")
        .first()
    )
    output = JobOutput(spark, "regression_holdout_report", output_dir)
    output.report(
        weight_norm=np.linalg.norm(model.weights),
        largest_weights=get_top_weights(FEATURES, model.weights),
    )
    results = {
        **_to_indexed_dict("w", model.weights),
        "bias": model.bias,
        **metrics.asDict(),
        "line_r2": r_squared(baseline_model, moments[PROD].select([0, -1])),
    }
    return create_local_dataframe(spark, results.items(), "item string, value double")


def residual_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a least-squares model's production residuals with their normal quantiles, and report their histogram."""
    residuals_df = _compute_production_residuals(spark, data_dir)
    bins = histograms(residuals_df, ["residual"]).drop("column_name").collect()
    JobOutput(spark, "residual_diagnostics", output_dir).report(
        residual_histogram=sorted(bins)
    )
    return with_normal_quantiles(residuals_df, "residual", "row_id")


def residual_spread(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Check for heteroscedasticity: return the production residuals' mean and standard deviation by prediction band."""
    ranked_df = with_competition_rank(
        _compute_production_residuals(spark, data_dir),
        ["prediction", "row_id"],
        "position",
        size="rows",
    )
    return ranked_df.groupBy(
        expr(f"int((position - 1) * {bands} div rows) AS band")
    ).agg(
        expr("count(*) AS n"),
        expr("avg(prediction) AS mean_prediction"),
        expr("avg(residual) AS mean_residual"),
        expr("stddev_pop(residual) AS residual_std"),
    )


def penalized_regression_fits(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> DataFrame:
    """Fit lasso, ridge and elastic net on outlier-capped features, and compare their weights and production R2."""
    df = read_regression_rows(spark, data_dir)
    moments = compute_moments_by_group(
        Fences.fit(filter_by_stage(df, TRAIN), FEATURES).cap(df), _COLUMNS, "stage"
    )
    models = {
        "lasso": elastic_net(moments[TRAIN], alpha, l1_ratio=1.0),
        "ridge": ridge(moments[TRAIN], alpha),
        "elastic_net": elastic_net(moments[TRAIN], alpha, l1_ratio=0.5),
    }
    results = [
        (name, *item)
        for name, model in models.items()
        for item in {
            **_get_raw_coefficients(model),
            "test_r2": r_squared(model, moments[PROD]),
        }.items()
    ]
    return create_local_dataframe(
        spark, results, "model string, item string, value double"
    )


def linear_descent_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear model by gradient descent on the first 68% of rows by ``row_id``, and test it on the rest.

    The model is exported as ``linear_model.json``, which ``linear_request_scoring`` can serve.
    """
    df = read_regression_rows(spark, data_dir)
    (split_col,) = build_split_columns(
        df, [fraction_split(col("row_id"), 0.68, rounding=math.floor)]
    )
    moments = compute_moments_by_group(df, _COLUMNS, split_col)
    train_moments = moments[0]
    test_moments = moments[1]
    model, _ = fit_linear_gd(
        train_moments,
        _build_standard_scaling(train_moments),
        GradientDescentSettings(rate=0.1, epochs=20_000, tolerance=1e-12),
    )
    path = JobOutput(spark, "linear_descent_export", output_dir).path(
        "linear_model.json"
    )
    ServedModel(model, model_version="1.0", schema_version="1.0").save(spark, path)
    results = {
        **_to_indexed_dict("w", model.weights),
        "bias": model.bias,
        **_to_indexed_dict("mu", model.scaling.centre),
        **_to_indexed_dict("sigma", model.scaling.scale),
        "train_mse": mean_squared_error(model, train_moments),
        "test_mse": mean_squared_error(model, test_moments),
    }
    return create_local_dataframe(spark, results.items(), "item string, value double")


def linear_descent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch loss of linear gradient descent with regularisation and gradient clipping."""
    train_moments = _compute_train_moments(spark, data_dir)
    settings = GradientDescentSettings(
        rate=0.01, epochs=2_000, tolerance=1e-9, penalty=1.0, clip=10.0
    )
    return create_local_dataframe(
        spark,
        enumerate(
            fit_linear_gd(
                train_moments, _build_standard_scaling(train_moments), settings
            )[1]
        ),
        "epoch int, loss double",
    )


def closed_form_vs_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the closed-form least-squares solution with gradient descent on raw and on standardised features.

    Runs that diverge, as happens with poorly scaled features, produce null values. Reports the distance of each
    gradient descent solution from the closed-form solution.
    """
    train_moments = _compute_train_moments(spark, data_dir)
    closed_form_model = fit_minimum_norm(train_moments)
    models = {"closed_form": closed_form_model}
    gd_configs = {
        "descent_raw": (Scaling.identity(NUM_FEATURES), 0.05),
        "descent_standardized": (_build_standard_scaling(train_moments), 0.2),
    }
    for name, (scaling, learning_rate) in gd_configs.items():
        # The learning rate and tolerance are specified for MSE; rescale them because the optimiser minimises MSE / 2.
        try:
            models[name], _ = fit_linear_gd(
                train_moments,
                scaling,
                GradientDescentSettings(
                    2 * learning_rate, epochs=10_000, tolerance=1e-12 / 2
                ),
            )
        except DivergenceError:
            models[name] = LinearModel(scaling, np.full(NUM_FEATURES, np.nan), np.nan)
    distances = {
        name: compare_models(models[name], closed_form_model, train_moments)
        for name in gd_configs
    }
    JobOutput(spark, "closed_form_vs_descent", output_dir).report(
        distance_from_closed_form=distances
    )
    results = [
        (name, *item)
        for name, model in models.items()
        for item in {
            **_get_raw_coefficients(model),
            "mse": mean_squared_error(model, train_moments),
        }.items()
    ]
    return create_local_dataframe(
        spark, results, "method string, item string, value double"
    )


def linear_feed_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's influence on the coefficients and production MSE with leave-one-feed-out refits.

    Each comparison is run with and without L2 regularisation.
    """
    df = read_regression_rows(spark, data_dir)
    moments_by_feed = compute_moments_by_group(
        filter_by_stage(df, TRAIN), _COLUMNS, "feed"
    )
    prod_moments = compute_moments(filter_by_stage(df, PROD), _COLUMNS)
    train_moments = sum(moments_by_feed.values(), Moments.empty(len(_COLUMNS)))
    results = []
    for penalty in (0, 1):
        full_model = ridge(
            train_moments, penalty, _build_standard_scaling(train_moments)
        )
        full_mse = mean_squared_error(full_model, prod_moments)
        for (feed, feed_moments), remaining_moments in zip(
            moments_by_feed.items(),
            leave_one_out_moments(list(moments_by_feed.values())),
        ):
            if not remaining_moments.count:
                results.append(
                    (feed, penalty, feed_moments.count, None, None, full_mse, None)
                )
                continue
            refit_model = ridge(
                remaining_moments, penalty, _build_standard_scaling(remaining_moments)
            )
            shift = compare_models(full_model, refit_model, prod_moments)
            refit_mse = mean_squared_error(refit_model, prod_moments)
            results.append(
                (
                    feed,
                    penalty,
                    feed_moments.count,
                    shift["weight_shift"],
                    shift["bias_shift"],
                    full_mse,
                    refit_mse,
                )
            )
    return create_local_dataframe(
        spark,
        results,
        "feed string, reg_lambda int, feed_rows bigint, weight_shift double, bias_shift double, "
        "mse_with double, mse_without double",
    )


def ridge_alpha_selection(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.1, 1.0, 10.0, 2.0, 4.0, 5.0),
    fold_count: int = 5,
) -> DataFrame:
    """Select the ridge alpha by cross-validated R2, and return each candidate's production R2 after refitting."""
    fold_moments, train_moments, prod_moments = _compute_fold_moments(
        spark, data_dir, fold_count
    )
    cv_scores = cross_validate_ridge(fold_moments, alphas)
    best_index = best_position(cv_scores)
    rows = [
        (
            i + 1,
            alpha,
            score,
            i == best_index,
            r_squared(ridge(train_moments, alpha), prod_moments),
        )
        for i, (alpha, score) in enumerate(zip(alphas, cv_scores))
    ]
    return create_local_dataframe(
        spark,
        rows,
        "candidate int, alpha double, mean_r2 double, chosen boolean, test_r2 double",
    )


def elastic_net_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fold_count: int = 5,
) -> DataFrame:
    """Tune the elastic net by cross-validated MSE over seven L1 ratios, each with a regularisation path of 100 alphas.

    Reports the production R2 of the best pair after refitting on the full training set.
    """
    fold_moments, train_moments, prod_moments = _compute_fold_moments(
        spark, data_dir, fold_count
    )
    cv_results = []
    for l1_tenths in range(1, 8):
        alphas = penalty_path(train_moments, l1_tenths / 10)
        mse_path = cross_validate_elastic_net(fold_moments, alphas, l1_tenths / 10)
        cv_results += [
            (l1_tenths, step, alpha, mse)
            for step, (alpha, mse) in enumerate(zip(alphas, mse_path))
        ]
    best_index = best_position([-mse for *_, mse in cv_results])
    if best_index is not None:
        l1_tenths, _, alpha, _ = cv_results[best_index]
        model = elastic_net(train_moments, alpha, l1_tenths / 10)
        JobOutput(spark, "elastic_net_selection", output_dir).report(
            alpha=alpha,
            l1_ratio=l1_tenths / 10,
            coefficients=model.coefficients(FEATURES),
            prod_r2=r_squared(model, prod_moments),
        )
    rows = [(*result, i == best_index) for i, result in enumerate(cv_results)]
    return create_local_dataframe(
        spark,
        rows,
        "l1_tenths int, step int, alpha double, mean_mse double, chosen boolean",
    )
