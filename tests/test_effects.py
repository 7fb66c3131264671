"""Test high-cardinality fixed-effects regression against dense least squares and the optimality conditions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallywick.models import effects
from tallywick.models.effects import fit_effects
from tallywick.models.newton import ConvergenceError
from tallywick.plans import retail
from tests import brute_force as slow
from tests.tables import make_df_from_columns, frame, load, report, make_df_from_rows


def assert_optimal(
    pdf: pd.DataFrame, target: str, weights: pd.DataFrame, intercept: float
) -> pd.Series:
    """Assert zero mean residual per level and zero weight for each factor's first level. Return the residuals."""
    weights_by_factor = {
        factor: group.set_index("level").weight
        for factor, group in weights.groupby("factor")
    }
    residuals = (
        pdf[target]
        - intercept
        - sum(
            pdf[factor].map(level_weights)
            for factor, level_weights in weights_by_factor.items()
        )
    )
    for factor, level_weights in weights_by_factor.items():
        assert (
            set(level_weights.index) == set(pdf[factor])
            and level_weights[min(level_weights.index)] == 0
        )
        assert residuals.groupby(pdf[factor]).mean().abs().max() <= 1e-6 * pdf[
            target
        ].std(ddof=0)
    return residuals


@pytest.fixture(scope="module")
def sales():
    """Synthetic sales: one buyer has a third of the rows, region is collinear with shop, and two rows share no level with the rest."""
    rng = np.random.default_rng(4)
    buyer, item, shop = rng.integers([[80], [25], [6]], size=(3, 600))
    buyer[::3], (buyer[1:3], item[1:3], shop[1:3]) = 7, (900, 900, 900)
    price = (
        1e6
        + rng.normal(size=901)[buyer]
        + 3 * np.sin(item)
        + shop % 4
        + rng.normal(size=600)
    )
    levels = pd.DataFrame(
        {"buyer": buyer, "item": item, "shop": shop, "region": shop // 2}
    ).astype(str)
    return levels.assign(price=price)


@pytest.mark.parametrize("factors", [["item", "buyer", "shop", "region"], ["buyer"]])
def test_fitted_values_match_dense_least_squares(spark, sales, factors):
    df = spark.createDataFrame(sales.reset_index()).coalesce(2)
    fit = fit_effects(df, factors, "price", cells_per_level=30)
    assert_optimal(sales, "price", frame(fit.weights, "factor", "level"), fit.intercept)
    design = pd.get_dummies(sales[factors]).to_numpy(float)
    centred = sales.price - sales.price.mean()
    residuals = centred - design @ np.linalg.lstsq(design, centred)[0]
    assert_allclose(
        sales.price - frame(fit.predict(df), "index").prediction, residuals, atol=1e-5
    )
    assert (fit.r2, fit.rmse) == pytest.approx(
        (1 - residuals.var() / centred.var(), residuals.std(ddof=0))
    )


def test_high_cardinality_fit_converges_in_few_passes(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "a": rng.integers(50_000, size=500_000),
            "b": rng.integers(50_100, size=500_000),
        }
    )
    pdf["y"] = np.sin(pdf.a) + np.cos(pdf.b) + rng.normal(0, 0.1, len(pdf))
    fit = fit_effects(make_df_from_columns(spark, **pdf), ["a", "b"], "y")
    weights = frame(fit.weights, "factor", "level")
    assert len(weights) > 100_000 and fit.passes < 25 and fit.r2 > 0.99
    assert_optimal(pdf.astype({"a": str, "b": str}), "y", weights, fit.intercept)


def test_block_size_is_bounded_with_many_cells_per_level(spark):
    columns = [
        "id % 100 AS value",
        "1L AS n",
        "0D AS mean",
        "0 AS place0",
        "int(1 + id DIV 100) AS place1",
    ]
    with effects._build_grouped_blocks(
        spark.range(400_000, numPartitions=1).selectExpr(*columns), 2, 0
    ) as blocks:
        sizes = blocks.reduce(
            lambda block: np.array([len(effects._CellBlock.of(block).n)]), np.append
        )
    assert sizes.sum() == 400_000 and sizes.max() <= 2**16 + 4_000


def test_drops_invalid_rows_and_fits_constant_target_as_intercept(spark):
    rows = [
        ("a", 1, 0.1),
        ("b", 1, 0.1),
        ("b", 2, 0.1),
        (None, 1, 5.0),
        ("c", 1, np.nan),
        ("d", 1, None),
    ]
    df = make_df_from_rows(spark, rows, "x string, z int, y double")
    fit = fit_effects(df, ["x", "z"], "y")
    assert frame(fit.weights, "factor", "level").level.tolist() == ["a", "b", "1", "2"]
    assert (fit.intercept, fit.rmse) == pytest.approx((0.1, 0))
    empty_fit = fit_effects(df.where("x IS NULL"), ["x", "z"], "y")
    assert (
        empty_fit.intercept is None
        and empty_fit.weights.dtypes == fit.weights.dtypes
        and empty_fit.weights.isEmpty()
    )


def test_raises_if_not_converged_within_max_passes(spark, sales):
    with pytest.raises(ConvergenceError):
        fit_effects(
            spark.createDataFrame(sales).coalesce(1),
            ["buyer", "item"],
            "price",
            max_passes=3,
        )


def test_retail_price_effects(spark, data_dir, tmp_path):
    result = frame(
        retail.retail_price_effects(spark, data_dir, tmp_path), "factor", "level"
    )
    lines = slow.filter_finite_rows(
        load(data_dir, "retail_lines").dropna(subset=["customer_id", "country"]),
        ["unit_price"],
    )
    lines = lines.astype({"customer_id": int}).astype({"customer_id": str})
    (intercept,) = set(result.intercept)
    residuals = assert_optimal(lines, "unit_price", result, intercept)
    for factor, group in result.groupby("factor"):
        assert_allclose(
            group[["lines", "mean_price"]],
            lines.groupby(factor).unit_price.agg(["size", "mean"]),
            atol=1e-9,
        )
    metrics = report(tmp_path)
    assert metrics["rmse"] == pytest.approx(residuals.std(ddof=0))
    assert metrics["r2"] == pytest.approx(1 - residuals.var() / lines.unit_price.var())
