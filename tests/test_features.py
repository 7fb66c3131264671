"""Test fitted transforms, encoders and drift metrics on hand-written rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallywick.operators.drift import build_drift_report, detect_mean_shift
from tallywick.operators.encoding import OneHotEncoder, OrdinalEncoder
from tallywick.operators.moments import compute_moments_by_group
from tallywick.operators.quantiles import quantiles
from tallywick.operators.scaling import (
    Log1p,
    MinMaxScaler,
    RobustScaler,
    StandardScaler,
    TransformChain,
)
from tests.tables import frame, make_df_from_rows


def values(spark, *numbers):
    return make_df_from_rows(spark, [(number,) for number in numbers], "x double")


def apply_chain(chain: TransformChain, df) -> list[float]:
    return [row.x for row in chain.transform(df).collect()]


def test_scaler_uses_training_statistics_on_new_data(spark):
    chain = TransformChain(["x"], [StandardScaler()]).fit(values(spark, 5, 5, 5))
    assert (chain.steps[0].mu, chain.steps[0].sigma) == ([5], [1])
    assert apply_chain(chain, values(spark, 5, 1005)) == [0, 1000]


@pytest.mark.parametrize("bad", [math.nan, math.inf, None])
def test_non_finite_value_fails_fit_and_transform(spark, bad):
    unfitted_chain = TransformChain(["x"], [StandardScaler()])
    with pytest.raises(PySparkException, match="is not finite"):
        unfitted_chain.fit(values(spark, 1, bad))
    with pytest.raises(PySparkException, match="is not finite"):
        apply_chain(unfitted_chain.fit(values(spark, 1, 2)), values(spark, bad))


def test_min_max_scaler_clips_and_counts_out_of_range_values(spark):
    train_df = values(spark, 0, 10)
    test_df = values(spark, -5, 0, 5, 10, 15)
    assert apply_chain(
        TransformChain(["x"], [MinMaxScaler()]).fit(train_df), test_df
    ) == [-0.5, 0, 0.5, 1, 1.5]
    clipping_chain = TransformChain(["x"], [MinMaxScaler(clip=True)]).fit(train_df)
    assert apply_chain(clipping_chain, test_df) == [0, 0, 0.5, 1, 1]
    assert [
        row[0]
        for row in test_df.select(clipping_chain.steps[0].outside(["x"])).collect()
    ] == [1, 0, 0, 0, 1]


def test_log1p_rejects_negative_inputs_unless_shifted(spark):
    with pytest.raises(ValueError, match="negative input"):
        Log1p().fit(values(spark, -1, 1), ["x"])
    with pytest.raises(ValueError, match="distinct"):
        Log1p(columns=[0, 0]).fit(values(spark, 1), ["x"])
    shifted_chain = TransformChain(
        ["x"], [Log1p(allow_shift=True, shift_value=1.0)]
    ).fit(values(spark, -1, 1))
    assert apply_chain(shifted_chain, values(spark, -1, 1)) == pytest.approx(
        [0, math.log(3)]
    )
    with pytest.raises(PySparkException, match="negative input"):
        apply_chain(shifted_chain, values(spark, -1.5))


def test_saved_chain_round_trips_and_is_validated_on_load(spark, tmp_path):
    df = make_df_from_rows(
        spark, [(0, 10), (1, 20), (2, 30), (7, 35)], "`a.b` int, `c d` double"
    )
    steps = [
        Log1p(columns=[0]),
        RobustScaler(q_low=10, q_high=90),
        MinMaxScaler(clip=True),
        StandardScaler(),
    ]
    chain = TransformChain(df.columns, steps).fit(df)
    path = f"{tmp_path}/chain.json"
    chain.save(spark, path)
    result = TransformChain.load(spark, path, df.columns).transform(df).collect()
    assert result == chain.transform(df).collect()
    assert_allclose(
        [np.mean(result, axis=0), np.std(result, axis=0)], [[0, 0], [1, 1]], atol=1e-12
    )
    with pytest.raises(ValueError, match="not fitted for 3 features"):
        TransformChain.load(spark, path, ["a", "b", "c"])
    with pytest.raises(ValueError, match="unknown type tag"):
        TransformChain.from_dict(
            {**chain.to_dict(), "steps": [{"type": "Guess"}]}, df.columns
        )
    with pytest.raises(ValueError, match="is not fitted"):
        TransformChain(df.columns, steps).to_dict()


@pytest.mark.parametrize("literal_levels", [1_000, 1])
def test_ordinal_encoder_uses_code_point_order_at_any_cardinality(
    spark, literal_levels
):
    texts = ["b", "B", "\U0001f600", "\uffee", None, "unseen"]
    df = make_df_from_rows(spark, list(enumerate(texts)), "id int, `the level` string")
    encoder = OrdinalEncoder.fit(df.where("id < 5"), ["the level"], literal_levels)
    assert frame(encoder.transform(df), "id")["the level"].tolist() == [
        1,
        0,
        3,
        2,
        -1,
        -1,
    ]
    with pytest.raises(PySparkException, match="unseen level"):
        encoder.transform(df, refuse_unseen=True).collect()


def test_one_hot_encoder_keeps_levels_that_differ_only_by_case(spark):
    df = make_df_from_rows(spark, [("B",), ("A",), ("b",), (None,)], "x string")
    encoded_df = OneHotEncoder.fit(df, ["x"], drop_first=True).transform(df)
    assert encoded_df.columns == ["x_B", "x_b_2"] and encoded_df.collect() == [
        (1, 0),
        (0, 0),
        (0, 1),
        (0, 0),
    ]


def test_sparse_one_hot_moments_match_dense(spark):
    rows = [("abc"[i % 3] if i % 7 else None, "uv"[i % 2], i * i) for i in range(30)]
    df = make_df_from_rows(spark, rows, "p string, q string, x int")
    encoder = OneHotEncoder.fit(df, ["p", "q"], drop_first=True)
    dense = compute_moments_by_group(
        encoder.transform(df), [*encoder.outputs, "x"], lit(0)
    )[0]
    sparse = compute_moments_by_group(
        encoder.transform_sparse(df), ["x"], lit(0), ["p", "q"], len(encoder.outputs)
    )[0]
    assert_allclose(
        [sparse.mean, *sparse.scatter], [dense.mean, *dense.scatter], atol=1e-9
    )


def compute_drift(train_df, production_df):
    combined_df = train_df.withColumn("later", lit(False)).union(
        production_df.withColumn("later", lit(True))
    )
    return build_drift_report(
        combined_df,
        ["x"],
        col("later"),
        quantiles(train_df, ["x"], [i / 10 for i in range(11)]),
    ).first()


def test_psi_with_duplicate_bin_edges_matches_manual_calculation(spark):
    # The decile edges are 0 (seven times), then 1 to 4. Non-empty bins start at 0, just above 0, and at 1, 2 and 3.
    result = compute_drift(
        values(spark, *[0] * 7, 1, 2, 3, 4), values(spark, 0, 0.5, 4, 4, 9)
    )
    proportions = [
        (1 / 4, 7 / 11),
        (1 / 4, 1e-6),
        (1e-6, 1 / 11),
        (1e-6, 1 / 11),
        (2 / 4, 2 / 11),
    ]
    assert (result.psi, result.unbinned) == (
        pytest.approx(sum((p - q) * math.log(p / q) for p, q in proportions)),
        1,
    )


def test_detects_drift_outside_training_range(spark):
    train_df = values(spark, *range(100))
    shifted_df = values(spark, *range(200, 300))
    assert compute_drift(train_df, train_df) == pytest.approx((0, 0, 1, False, 0, 0))
    assert compute_drift(train_df, shifted_df).unbinned == 100
    shift = detect_mean_shift(
        shifted_df, ["x"], StandardScaler().fit(train_df, ["x"])
    ).first()
    assert shift.shifted and (shift.mean_z, shift.std_ratio) == pytest.approx(
        (200 / np.arange(100).std(), 1)
    )
