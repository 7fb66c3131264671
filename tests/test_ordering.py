"""Tests for ranking, running totals, quantiles and splits on skewed data with ties."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tallywick.operators import quantiles as quantiles_module
from tallywick.operators import splits
from tallywick.operators.quantiles import (
    grouped_quantiles,
    quantiles,
    quantiles_by_group,
    quantiles_of_subsets,
)
from tallywick.operators.ranking import (
    with_competition_rank,
    with_running_totals,
    second_largest,
    top_k,
    top_k_per_group,
)
from tallywick.operators.splits import (
    build_split_columns,
    folds,
    with_holdout,
    with_holdout_and_folds,
    with_three_way_split,
)
from tests.tables import make_df_from_columns, frame, make_df_from_rows


@pytest.fixture(scope="module")
def skewed():
    """Return data where a third of the rows share one group and value, with a null group and many small groups."""
    rng, size = np.random.default_rng(3), 9_000
    pdf = pd.DataFrame(
        {
            "id": np.arange(size),
            "team": rng.zipf(1.4, size).astype(str),
            "amount": rng.integers(0, 9, size),
        }
    )
    pdf["value"] = rng.normal(size=size).round(2)
    pdf.loc[::3, ["team", "value"]] = "1", 0.25
    pdf.loc[1::10, "team"] = None
    return pdf


def test_running_totals_within_groups(spark, skewed):
    sums_df = (
        make_df_from_columns(spark, **skewed)
        .groupBy("team", "value")
        .agg(F.sum("amount").alias("amount"))
    )
    result = frame(
        with_running_totals(
            sums_df, [-col("value")], {"amount": col("amount")}, ["team"]
        ),
        "team",
        "value",
    )
    groups = result[::-1].groupby("team", dropna=False).amount
    assert result.amount.sum() == skewed.amount.sum()
    assert result.amount_before.equals(groups.cumsum().sort_index() - result.amount)
    assert result.amount_total.equals(groups.transform("sum").sort_index())


def test_tied_ranks_within_groups(spark, skewed):
    result = frame(
        with_competition_rank(
            make_df_from_columns(spark, **skewed),
            ["value"],
            "place",
            ["team"],
            size="rows",
        ),
        "id",
    )
    groups = skewed.groupby("team", dropna=False).value
    assert result.place.tolist() == groups.rank(method="min").tolist()
    assert result.rows.tolist() == groups.transform("size").tolist()


def test_skewed_ties_share_a_rank_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = with_competition_rank(
            make_df_from_columns(spark, **skewed), ["value"], "place"
        )
        result = frame(ranked_df.withColumn("task", spark_partition_id()), "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert result.place.tolist() == skewed.value.rank(method="min").tolist()
    assert result.task[result.value == 0.25].nunique() > 3


def test_rank_handles_timestamp_nan_and_null_group_keys_across_range_partitions(spark):
    df = spark.range(1_200).selectExpr(
        "id",
        "timestamp_micros(id % 2) AS instant",
        "if(id % 3 = 0, double('NaN'), NULL) AS a",
        "if(id % 3 = 1, double('NaN'), NULL) AS b",
        "map('carried', id) AS other",
    )
    result = frame(
        with_competition_rank(df, ["id"], "place", by=["instant", "a", "b"]).select(
            "id", "place"
        ),
        "id",
    )
    assert result.place.tolist() == (result.id // 6 + 1).tolist()


def test_rank_handles_empty_input_and_nulls(spark):
    assert (
        with_competition_rank(
            make_df_from_rows(spark, [], "x double"), ["x"], "place"
        ).collect()
        == []
    )
    df = make_df_from_rows(
        spark,
        [(math.inf,), (None,), (-0.0,), (0.0,), (None,), (-math.inf,)],
        "x double",
    )
    assert sorted(
        row.place for row in with_competition_rank(df, ["x"], "place").collect()
    ) == [1, 1, 3, 4, 4, 6]


def test_top_k_and_second_largest(spark):
    df = make_df_from_rows(
        spark,
        [("a", x) for x in (1, 4, 3, 2, 7, 7, 6, None)] + [("b", 5), ("b", 5)],
        "team string, x int",
    )
    non_null_df = df.dropna()
    assert top_k(non_null_df, [-col("x")], 3).collect() == [
        (1, "a", 7),
        (2, "a", 7),
        (3, "a", 6),
    ]
    assert sorted(top_k_per_group(non_null_df, ["team"], ["x"]).collect()) == [
        ("a", 1, 1),
        ("b", 5, 1),
    ]
    assert second_largest(df, "x").collect() == [(6,)]
    assert dict(second_largest(df, "x", ["team"]).collect()) == {"a": 6, "b": None}


def test_quantiles_are_exact_over_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles_module, "_BINS_PER_PASS", 1)
    rng, size = np.random.default_rng(5), 5_001
    columns = {
        "narrow": 1e9 + rng.normal(size=size) * 1e-4,
        "wide": rng.standard_cauchy(size) ** 9,
        "tied": np.where(rng.random(size) < 0.6, 0.0, rng.normal(size=size)),
        "extreme": rng.choice([-8e307, -5e-324, -0.0, 5e-324, 1e-323, 8e307], size),
        "with gaps.1": rng.choice([np.nan, np.inf, -np.inf, 1.0, 2.0, 7.0], size),
    }
    probabilities = [0, 0.01, 0.25, 1 / 3, 0.5, 0.9999, 1]
    expected = [
        np.quantile(values[np.isfinite(values)], probabilities)
        for values in columns.values()
    ]
    assert_allclose(
        quantiles(
            make_df_from_columns(spark, **columns), list(columns), probabilities
        ).T,
        expected,
        rtol=1e-11,
    )


def test_quantiles_are_nan_for_empty_columns_and_groups(spark):
    df = make_df_from_rows(
        spark,
        [(None, 1.0, None), (None, 2.0, None), ("a", 5.0, math.nan)],
        "team string, x double, y double",
    )
    result = quantiles_by_group(df, ["x", "y"], [0.5], ["team"])
    assert_allclose(
        [result[key][0] for key in [(None,), ("a",), ("absent",)]],
        [[1.5, np.nan], [5, np.nan], [np.nan] * 2],
    )
    assert np.isnan(quantiles(df.limit(0), ["x"], [0.5])).all()
    with pytest.raises(ValueError, match="probabilities"):
        quantiles(df, ["x"], [50])


def test_quantiles_of_many_groups(spark, skewed):
    counts_df = make_df_from_columns(spark, **skewed).groupBy("team", "value").count()
    result = frame(
        grouped_quantiles(counts_df, "value", ["team"], low=0.1, middle=0.5), "team"
    )
    groups = skewed.groupby("team", dropna=False).value
    assert_allclose(
        result[["n", "low", "middle"]].T,
        [groups.size(), groups.quantile(0.1), groups.median()],
        atol=1e-12,
    )


def test_splits_depend_on_seed_but_not_on_row_order_or_partitioning(spark, skewed):
    df = make_df_from_columns(
        spark, id=skewed.id, label=np.where(skewed.amount > 6, None, skewed.amount % 2)
    )
    reordered_df = df.orderBy(desc("id")).repartition(3)
    baseline = frame(with_holdout_and_folds(df, ["id"], "label"), "id")
    assert baseline.split.equals(
        frame(with_holdout(reordered_df, ["id"], label="label"), "id").split
    )
    assert not baseline.split.equals(
        frame(with_holdout(df, ["id"], label="label", seed=1), "id").split
    )
    for _, group in baseline.groupby("label", dropna=False):
        assert (group.fold < 0).sum() == math.ceil(len(group) / 5) and np.ptp(
            np.bincount(group.fold[group.fold >= 0])
        ) <= 1


def test_three_way_split_is_independent_of_label_cardinality(spark, skewed):
    df = make_df_from_columns(spark, **skewed)
    result = frame(with_three_way_split(df, ["id"], "team", 0.15, 0.15), "id")
    for _, group in result.groupby("team", dropna=False):
        assert (
            (group.split == "test").sum()
            == (group.split == "validation").sum()
            == len(group) * 15 // 100
        )
    subset = frame(
        with_three_way_split(
            df.where("team IS NULL OR team = '2'"), ["id"], "team", 0.15, 0.15
        ),
        "id",
    )
    assert subset.equals(result[result.id.isin(subset.id)].reset_index(drop=True))
    unstratified = frame(with_three_way_split(df, ["id"]), "id")
    assert unstratified.split.value_counts().to_dict() == {
        "train": 5_400,
        "validation": 1_800,
        "test": 1_800,
    }


def test_more_folds_than_rows_and_keys_beyond_double_precision(spark):
    keys = [2**62 + 1, 2**62, -(2**63), 2**63 - 1]
    df = make_df_from_rows(spark, [(key,) for key in keys], "id bigint")
    (fold_col,) = build_split_columns(df, [folds(col("id"), 6)])
    assert [row[0] for row in df.select(fold_col).collect()] == [2, 1, 0, 3]


def test_folds_match_between_high_and_low_cardinality_paths(spark, monkeypatch):
    df = spark.range(300).selectExpr("id", "nullif(id * id % 7, 0) AS label")
    expected = frame(with_holdout_and_folds(df, ["id"], "label"), "id")
    monkeypatch.setattr(splits, "_FEW_CLASSES", 1)
    assert frame(with_holdout_and_folds(df, ["id"], "label"), "id").equals(expected)


@pytest.mark.parametrize(
    "bits", ["xxhash64(id)", "if(id > 900, 7, 1)"], ids=["random", "lopsided"]
)
def test_quantiles_of_overlapping_subsets(spark, bits):
    df = spark.range(1_000).selectExpr(
        "sqrt(id) AS a", "id % 5 AS b", f"{bits} AS bits"
    )
    pdf = frame(df)
    expected = [
        np.quantile(pdf[pdf.bits & 1 << i > 0][["a", "b"]], [0.25, 0.75], axis=0)
        for i in range(3)
    ]
    assert_allclose(
        quantiles_of_subsets(df, ["a", "b"], [0.25, 0.75], "bits", 3), expected
    )
