"""Tests for column expressions using hand-written inputs. All text is synthetic."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from tallywick.functions.containers import build_map, filter_entries_above, top_entries
from tallywick.functions.numeric import (
    cents,
    clamp,
    is_finite,
    normal_quantile,
    round_half_even,
    safe_divide,
    sigmoid,
    clamped_mean,
)
from tallywick.functions.recode import Band, band_label, map_values, replace_values
from tallywick.functions.text import (
    clean_text,
    hour_of_day,
    keyword_category,
    parse_number,
    words,
)
from tests.tables import make_df_from_rows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on values in ``a value.1``, a name that needs quoting."""

    def evaluate(column_fn, values, data_type):
        df = make_df_from_rows(
            spark, [(value,) for value in values], f"`a value.1` {data_type}"
        )
        return [row[0] for row in df.select(column_fn("a value.1")).collect()]

    return evaluate


def test_safe_divide_handles_zero_and_null(spark):
    df = make_df_from_rows(
        spark, [(7, 2), (7, 0), (None, 0), (None, 2), (7, None)], "a bigint, b bigint"
    )
    result = df.select(
        safe_divide("a", "b"),
        safe_divide("a", "b", 0.0),
        safe_divide("a", "b", whole=True),
    ).collect()
    assert result == [
        (3.5, 3.5, 3),
        (None, 0, None),
        (None, 0, None),
        (None, None, None),
        (None, None, None),
    ]


def test_rounding(apply):
    actual = apply(
        lambda c: round_half_even(c, 2), [520 / 320, 203 / 200, 0.375, None], "double"
    )
    assert actual == [1.62, 1.01, 0.38, None]
    assert apply(cents, [0.125, -0.125, 19.99, 0.0, math.nan, math.inf], "double") == [
        13,
        -13,
        1999,
        0,
        None,
        None,
    ]
    assert apply(cents, [0.285, 1.115, -1.005, 0.2849999, 1e17], "double") == [
        29,
        112,
        -101,
        28,
        10**19,
    ]


def test_numeric_functions_handle_extreme_values(apply):
    values = [-5.0, 0.5, 1e308, math.inf, -math.inf, None]
    assert apply(is_finite, [*values, math.nan], "double") == [True] * 3 + [False] * 4
    assert apply(lambda c: clamp(c, 0.0, 1.0), values, "double") == [
        0,
        0.5,
        1,
        1,
        0,
        None,
    ]
    assert apply(sigmoid, [-1e9, 0.0, 1e9], "double") == [0, 0.5, 1]


def test_clamped_mean_is_exact_for_constant_column(spark):
    assert (
        make_df_from_rows(spark, [(0.1,)] * 10, "x double")
        .coalesce(1)
        .agg(clamped_mean("x"))
        .first()[0]
        == 0.1
    )


def test_normal_quantile_is_accurate_in_both_tails(apply):
    probabilities = [1e-300, 1e-12, 1e-5, 0.07, 0.08, 0.5, 0.8, 0.99, 1 - 1e-12]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert apply(normal_quantile, probabilities, "double") == pytest.approx(
        expected, rel=1e-14
    )


def test_text_is_split_and_trimmed_on_unicode_whitespace(apply):
    texts = ["\u00a0 Big\tData\u3000\n", "a\u200bb", " ", None]
    assert apply(lambda c: clean_text(c, {"\t": "_"}), texts, "string") == [
        "big_data",
        "a\u200bb",
        "",
        None,
    ]
    assert apply(words, texts, "string") == [["Big", "Data"], ["a\u200bb"], [], []]


def test_parse_number_accepts_only_plain_decimals(apply):
    texts = [
        " 41 ",
        "+41.5",
        "-0.5",
        "41 yrs",
        "1e3",
        "NaN",
        ".5",
        "41\n",
        "\u0664\u0661",
        "",
        None,
    ]
    assert apply(parse_number, texts, "string") == [41, 41.5, -0.5] + [None] * 8


def test_hour_of_day_accepts_only_valid_timestamps(apply):
    dst_gap_timestamp = "2025-03-09 02:30:00"
    texts = [
        dst_gap_timestamp,
        "2025-02-30 10:15:00",
        "2025-03-04 24:00:00",
        "2025-3-4 5:00:00",
        "2025-03-04",
        "",
    ]
    assert apply(hour_of_day, texts, "string") == [2] + [None] * 5


def test_keyword_category_substring_and_whole_word_matching(apply):
    rules = {"top": ["cto"], "next": ["director", "r&d (lab)"]}
    titles = ["DIRECTOR", "Group CTO", "cook", None]
    assert apply(lambda c: keyword_category(c, rules, "other"), titles, "string") == [
        "top",
        "top",
        "other",
        None,
    ]
    actual = apply(
        lambda c: keyword_category(c, rules, "other", True), titles, "string"
    )
    assert actual == ["next", "top", "other", None]


def test_recoding(apply):
    texts = ["Yes", "yes", "?", None]
    assert apply(lambda c: map_values(c, {"Yes": 1}, default=0), texts, "string") == [
        1,
        0,
        0,
        0,
    ]
    assert apply(
        lambda c: replace_values(c, {"?": None, "yes": "Yes"}), texts, "string"
    ) == ["Yes", "Yes", None, None]
    bands = [Band("low", 1), Band("medium", 2, closed=True)]
    actual = apply(lambda c: band_label(c, bands, "high"), [0, 1, 2, 3, None], "int")
    assert actual == ["low", "medium", "medium", "high", None]


def test_map_construction_filtering_and_top_entries(spark):
    rows = [
        (["a", "b", "a", None, "c", "d"], [1, 5, 3, 4, 5]),
        ([], [1]),
        (["a"], None),
    ]
    df = make_df_from_rows(spark, rows, "keys array<string>, values array<int>")
    maps_df = df.select(build_map("keys", "values").alias("m"))
    assert maps_df.select(
        col("m"), filter_entries_above("m", 3), top_entries("m", 2)
    ).collect() == [
        ({"a": 3, "b": 5, "c": 5}, {"b": 5, "c": 5}, [("b", 5), ("c", 5)]),
        ({}, {}, []),
        (None, None, None),
    ]
