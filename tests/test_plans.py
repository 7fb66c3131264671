"""Query plan tests for predicate pushdown, column pruning and shuffle counts."""

from __future__ import annotations

import re

import pytest

from tallywick.operators.splits import with_holdout, with_three_way_split
from tallywick.plans import advertising, monitoring, score_quality, staff
from tallywick.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_ad_selection_pushes_down_filter_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(advertising.cheap_ad_selection(spark, data_dir))
    assert "LessThan(cost,250)" in plan and count_shuffles(plan) == 0


def test_calibration_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(score_quality.calibration_bins(spark, data_dir))
    assert "ReadSchema: struct<y_true:int,y_score:double>" in plan
    assert "partial_count" in plan and count_shuffles(plan) == 1


def test_fitted_transform_uses_no_shuffle_or_python_udf(spark, data_dir, plan_of):
    plan = plan_of(monitoring.robust_minmax_features(spark, data_dir))
    assert count_shuffles(plan) == 0 and "Python" not in plan


@pytest.mark.parametrize("split", [with_holdout, with_three_way_split])
def test_exact_splits_do_not_shuffle(spark, data_dir, plan_of, split):
    assert (
        count_shuffles(
            plan_of(
                split(read_table(spark, data_dir, "census"), ["row_no"], label="income")
            )
        )
        == 0
    )


def test_second_highest_salary_uses_partial_window_group_limit(
    spark, data_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 2, Partial",
        plan_of(staff.department_pay_report(spark, data_dir)),
    )
