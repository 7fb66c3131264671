"""Tests for the regression jobs against NumPy reference models fitted on row-level data."""

from __future__ import annotations

import math
from datetime import datetime
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallywick.models.artifacts import ServedModel
from tallywick.plans import homes, regressions, salaries
from tests import brute_force as slow
from tests.tables import frame, load, report, write_rows

COEFFICIENT_NAMES = [*(f"w{i}" for i in range(8)), "bias"]


@pytest.fixture(scope="module")
def stages(data_dir):
    """Return the training and production features and targets as (x_train, y_train, x_prod, y_prod)."""
    log, x = slow.feature_log(data_dir, "target")
    is_train = (log.stage == "train").to_numpy()
    is_prod = (log.stage == "prod").to_numpy()
    y = log.target.to_numpy()
    return x[is_train], y[is_train], x[is_prod], y[is_prod]


@pytest.fixture(scope="module")
def clean_homes(data_dir):
    finite_rows = slow.filter_finite_rows(
        load(data_dir, "homes"), homes.NUMERIC_COLUMNS
    )
    return finite_rows.sort_values("row_no").drop_duplicates(homes.NUMERIC_COLUMNS)


def items(df, *key_columns):
    return frame(df, *key_columns).set_index(list(key_columns)).value


def test_home_price_model_is_fitted_on_training_split_only(
    spark, data_dir, clean_homes, tmp_path
):
    result = frame(homes.home_price_regression(spark, data_dir, tmp_path), "row_no")
    assert result.row_no.tolist() == clean_homes.row_no.tolist()
    is_train = slow.assert_holdout(result.split)
    price = clean_homes.price.to_numpy(float)
    x = clean_homes[["living_area", "bathrooms", "bedrooms", "age"]].to_numpy(float)
    x = np.column_stack([slow.capped(x, x[is_train]), clean_homes.fireplace])
    model = slow.ridge(x[is_train], price[is_train])
    assert_allclose(result.prediction, slow.add_intercept_column(x) @ model, rtol=1e-9)
    assert_allclose(result.residual, price - result.prediction)
    assert report(tmp_path)["errors"]["test"]["r2"] == pytest.approx(
        slow.r2(model, x[~is_train], price[~is_train])
    )


def test_feature_screen_f_values_and_vif(spark, data_dir, clean_homes):
    result = frame(homes.regression_feature_screen(spark, data_dir), "place")
    assert result.f_value.is_monotonic_decreasing and set(result.n) == {
        len(clean_homes)
    }
    for row in result.itertuples():
        feature = clean_homes[row.feature].to_numpy(float)
        other_features = clean_homes[
            [name for name in homes.HOME_FEATURES if name != row.feature]
        ].to_numpy(float)
        r2 = np.corrcoef(feature, clean_homes.price)[0, 1] ** 2
        assert row.f_value == pytest.approx(
            r2 * (len(feature) - 2) / (1 - r2), rel=1e-9
        )
        assert row.vif == pytest.approx(
            feature
            @ feature
            / np.linalg.lstsq(other_features, feature, rcond=None)[1][0],
            rel=1e-9,
        )


def test_salary_models(spark, data_dir, tmp_path):
    records = (
        load(data_dir, "salary_records")
        .drop_duplicates("serial_no")
        .sort_values("serial_no")
    )
    records["age"] = pd.to_numeric(
        records.age.where(
            records.age.str.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", na=False)
        )
    )
    numeric = records[salaries.NUMBERS].where(np.isfinite)
    numeric = numeric.fillna(numeric.mean())
    categorical = records[salaries.CATEGORICAL_COLUMNS].apply(
        lambda column: column.fillna(slow.most_frequent_value(column))
    )
    categorical["education_level"] = (
        categorical.education_level.str.strip()
        .str.lower()
        .replace("master's degree", "master's")
    )
    categorical["job_title"] = [
        next(
            (
                name
                for name, keywords in salaries.JOB_CATEGORIES.items()
                if any(word in title for word in keywords)
            ),
            "Operations_Other",
        )
        for title in categorical.job_title.str.lower()
    ]
    result = frame(
        salaries.salary_model_comparison(spark, data_dir, tmp_path), "serial_no"
    )
    is_train = slow.assert_holdout(result.split)
    y = numeric.salary.to_numpy()
    x = numeric[["years_experience", "age"]].to_numpy()
    x = np.column_stack(
        [slow.standardise(x, x[is_train]), pd.get_dummies(categorical, drop_first=True)]
    )
    assert_allclose(result.salary, y)
    for name, features, alpha in (
        ("full", x, 0),
        ("line", x[:, :1], 0),
        ("ridge", x, 1),
    ):
        model = slow.ridge(features[is_train], y[is_train], alpha)
        assert_allclose(
            result[f"{name}_prediction"],
            slow.add_intercept_column(features) @ model,
            rtol=1e-8,
        )
        assert report(tmp_path)["test"][name]["r2"] == pytest.approx(
            slow.r2(model, features[~is_train], y[~is_train])
        )


def test_holdout_report(spark, data_dir, stages):
    x, y, x_prod, y_prod = stages
    model = slow.ridge(slow.standardise(x, x), y)
    residuals = y_prod - slow.add_intercept_column(slow.standardise(x_prod, x)) @ model
    n = len(y_prod)
    r2 = 1 - np.mean(residuals**2) / y_prod.var()
    expected = {
        **dict(zip(COEFFICIENT_NAMES, model)),
        "mse": np.mean(residuals**2),
        "rmse": np.mean(residuals**2) ** 0.5,
        "mae": np.abs(residuals).mean(),
        "mape": 100 * np.abs(residuals[y_prod != 0] / y_prod[y_prod != 0]).mean(),
        "r2": r2,
        "adjusted_r2": 1 - (1 - r2) * (n - 1) / (n - 9),
        "line_r2": slow.r2(slow.ridge(x[:, :1], y), x_prod[:, :1], y_prod),
    }
    actual = dict(items(regressions.regression_holdout_report(spark, data_dir), "item"))
    assert actual == pytest.approx(expected, rel=1e-9)


def test_residual_normal_quantiles_and_spread(spark, data_dir, stages, tmp_path):
    x, y, x_prod, y_prod = stages
    result = frame(
        regressions.residual_diagnostics(spark, data_dir, tmp_path), "row_id"
    )
    n = len(y_prod)
    assert_allclose(
        result.prediction,
        slow.add_intercept_column(x_prod) @ slow.ridge(x, y),
        rtol=1e-9,
    )
    assert_allclose(result.residual, y_prod - result.prediction)
    ordered = result.sort_values(["residual", "row_id"])
    medians = [
        1 - 0.5 ** (1 / n),
        *((np.arange(2, n) - 0.3175) / (n + 0.365)),
        0.5 ** (1 / n),
    ]
    assert ordered.position.tolist() == list(range(1, n + 1))
    assert_allclose(
        ordered.normal_quantile, [NormalDist().inv_cdf(m) for m in medians], atol=1e-11
    )
    assert sum(row["frequency"] for row in report(tmp_path)["residual_histogram"]) == n

    deciles = (
        result.sort_values(["prediction", "row_id"])
        .groupby(np.arange(n) * 10 // n)
        .residual
    )
    spread = frame(regressions.residual_spread(spark, data_dir), "band")
    assert spread.n.tolist() == deciles.size().tolist()
    assert_allclose(
        spread[["mean_residual", "residual_std"]].T,
        [deciles.mean(), deciles.std(ddof=0)],
    )


def test_penalised_fits(spark, data_dir, stages):
    x_raw, y, x_prod, y_prod = stages
    x = slow.capped(x_raw, x_raw)
    result = items(
        regressions.penalized_regression_fits(spark, data_dir), "model", "item"
    )
    models = {
        "lasso": slow.elastic_net(x, y, 1, 1),
        "ridge": slow.ridge(x, y, 1),
        "elastic_net": slow.elastic_net(x, y, 1, 0.5),
    }
    for name, model in models.items():
        assert_allclose(
            result[name][COEFFICIENT_NAMES],
            model,
            rtol=1e-8,
            atol=1e-12 if name == "ridge" else 0,
        )
        assert result[name]["test_r2"] == pytest.approx(
            slow.r2(model, slow.capped(x_prod, x_raw), y_prod)
        )


def run_gradient_descent(
    x, y, learning_rate, max_epochs, tolerance, penalty=0.0, clip=math.inf, halved=True
):
    design = slow.add_intercept_column(x)
    model = np.zeros(x.shape[1] + 1)
    losses = []
    while len(losses) < max_epochs and not (
        len(losses) > 1 and abs(losses[-1] - losses[-2]) < tolerance
    ):
        error = design @ model - y
        losses.append(
            (np.sum(error**2) + penalty * model[:-1] @ model[:-1])
            / len(y)
            / (2 if halved else 1)
        )
        gradient = (
            (design.T @ error + penalty * np.append(model[:-1], 0))
            / len(y)
            * (1 if halved else 2)
        )
        gradient[:-1] *= min(1, clip / np.linalg.norm(gradient[:-1]))
        gradient[-1] = np.clip(gradient[-1], -clip, clip)
        model -= learning_rate * gradient
    return model, losses


def test_gradient_descent_exports_servable_model(spark, data_dir, tmp_path):
    log, x = slow.feature_log(data_dir, "target")
    n_train = 68 * len(x) // 100
    y = log.target.to_numpy()
    x_scaled = slow.standardise(x, x[:n_train])
    model, _ = run_gradient_descent(x_scaled[:n_train], y[:n_train], 0.1, 20_000, 1e-12)
    result = items(regressions.linear_descent_export(spark, data_dir, tmp_path), "item")
    # Near the convergence tolerance, rounding in the row-level loss slightly shifts the stopping epoch.
    assert_allclose(result[COEFFICIENT_NAMES], model, atol=1e-4)
    assert_allclose(result[[f"mu{i}" for i in range(8)]], x[:n_train].mean(axis=0))
    assert_allclose(
        result[[f"sigma{i}" for i in range(8)]], slow.divisor(x[:n_train].std(axis=0))
    )
    assert result["train_mse"] == pytest.approx(
        slow.mse(model, x_scaled[:n_train], y[:n_train])
    )
    assert result["test_mse"] == pytest.approx(
        slow.mse(model, x_scaled[n_train:], y[n_train:])
    )
    served = ServedModel.load(spark, f"{tmp_path}/linear_model.json")
    assert served.model.weights.tolist() == result[COEFFICIENT_NAMES[:-1]].tolist()


def test_gradient_descent_loss_history(spark, data_dir, stages):
    x, y, *_ = stages
    _, losses = run_gradient_descent(
        slow.standardise(x, x), y, 0.01, 2_000, 1e-9, penalty=1.0, clip=10.0
    )
    assert_allclose(
        frame(regressions.linear_descent_history(spark, data_dir), "epoch").loss,
        losses,
        rtol=1e-10,
    )


def test_closed_form_vs_gradient_descent(spark, data_dir, stages):
    x, y, *_ = stages
    result = items(
        regressions.closed_form_vs_descent(spark, data_dir), "method", "item"
    )
    ols_model = np.linalg.pinv(slow.add_intercept_column(x), 1e-12) @ y
    assert_allclose(
        result["closed_form"][[*COEFFICIENT_NAMES, "mse"]],
        [*ols_model, slow.mse(ols_model, x, y)],
        rtol=1e-8,
    )
    assert result["descent_raw"].isna().all() and len(result["descent_raw"]) == 10
    scaled_model, _ = run_gradient_descent(
        slow.standardise(x, x), y, 0.2, 10_000, 1e-12, halved=False
    )
    weights = scaled_model[:-1] / slow.divisor(x.std(axis=0))
    assert_allclose(
        result["descent_standardized"][COEFFICIENT_NAMES],
        [*weights, scaled_model[-1] - weights @ x.mean(axis=0)],
        atol=1e-4,
    )


def test_feed_influence(spark, data_dir, stages):
    x, y, x_prod, y_prod = stages
    log, _ = slow.feature_log(data_dir, "target")
    feeds = log.feed[log.stage == "train"].to_numpy()

    def fit_ridge(subset, penalty):
        scaled_model = slow.ridge(
            slow.standardise(x[subset], x[subset]), y[subset], penalty
        )
        weights = scaled_model[:-1] / slow.divisor(x[subset].std(axis=0))
        return np.append(weights, scaled_model[-1] - weights @ x[subset].mean(axis=0))

    result = frame(
        regressions.linear_feed_influence(spark, data_dir), "feed", "reg_lambda"
    )
    assert len(result) == 2 * len(set(feeds))
    for feed, penalty, *values in result.itertuples(index=False):
        full_model, ablated_model = fit_ridge(slice(None), penalty), fit_ridge(
            feeds != feed, penalty
        )
        shifts = [
            np.linalg.norm((full_model - ablated_model)[:-1]),
            abs(full_model - ablated_model)[-1],
        ]
        errors = [
            slow.mse(model, x_prod, y_prod) for model in (full_model, ablated_model)
        ]
        assert_allclose(values, [(feeds == feed).sum(), *shifts, *errors], rtol=1e-7)


def test_feed_influence_is_null_when_no_training_rows_remain(spark, data_dir, tmp_path):
    rows = [
        (i, datetime(2025, 1, 1), "train", "web", [float(i)] * 8, 2.0 * i, 0, 0, 0.5)
        for i in range(4)
    ]
    result = regressions.linear_feed_influence(
        spark, write_rows(tmp_path, "feature_log", rows, like=data_dir)
    )
    assert sorted(result.collect()) == [
        ("web", penalty, 4, None, None, None, None) for penalty in (0, 1)
    ]


def test_ridge_selection(spark, data_dir, stages):
    x, y, x_prod, y_prod = stages
    result = frame(regressions.ridge_alpha_selection(spark, data_dir), "candidate")
    assert result.alpha.tolist() == [0.1, 1, 10, 2, 4, 5]
    assert result.index[result.chosen].tolist() == [result.mean_r2.idxmax()]
    for row in result.itertuples():
        scores = [
            slow.r2(
                slow.ridge(np.delete(x, fold, 0), np.delete(y, fold), row.alpha),
                x[fold],
                y[fold],
            )
            for fold in np.array_split(np.arange(len(y)), 5)
        ]
        assert row.mean_r2 == pytest.approx(np.mean(scores), rel=1e-10)
        assert row.test_r2 == pytest.approx(
            slow.r2(slow.ridge(x, y, row.alpha), x_prod, y_prod), rel=1e-10
        )


def test_elastic_net_selection(spark, data_dir, stages, tmp_path):
    x, y, x_prod, y_prod = stages
    result = frame(
        regressions.elastic_net_selection(spark, data_dir, tmp_path),
        "l1_tenths",
        "step",
    )
    lasso_alpha_max = np.abs((x - x.mean(axis=0)).T @ (y - y.mean())).max() / len(y)
    assert len(result) == 700 and result.index[result.chosen].tolist() == [
        result.mean_mse.idxmin()
    ]
    assert_allclose(
        result.alpha,
        lasso_alpha_max / (result.l1_tenths / 10) * 0.001 ** (result.step / 99),
    )
    for row in result[result.step.isin([0, 30, 66, 99])].itertuples():
        errors = [
            slow.mse(
                slow.elastic_net(
                    np.delete(x, fold, 0),
                    np.delete(y, fold),
                    row.alpha,
                    row.l1_tenths / 10,
                ),
                x[fold],
                y[fold],
            )
            for fold in np.array_split(np.arange(len(y)), 5)
        ]
        assert row.mean_mse == pytest.approx(np.mean(errors), rel=1e-9)
    refit = report(tmp_path)
    assert refit["prod_r2"] == pytest.approx(
        slow.r2(
            slow.elastic_net(x, y, refit["alpha"], refit["l1_ratio"]), x_prod, y_prod
        )
    )
