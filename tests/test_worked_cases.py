"""Tests for jobs against hand-computed results, using small synthetic inputs with ties, nulls and zero divisors."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from numpy.testing import assert_allclose

from tallywick.jobs import discover_jobs
from tallywick.sources.versions import VersionedFolder
from tests.tables import frame, report, write_rows

DAY = datetime(2025, 1, 1)


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Return a function that runs a job on the given tables and indexes the result by its first ``keys`` columns."""

    def run_job(
        job_name: str, tables: dict[str, list[tuple]], *job_args, keys: int = 1
    ) -> dict:
        for table_name, rows in tables.items():
            write_rows(tmp_path, table_name, rows, like=data_dir)
        rows = discover_jobs()[job_name](spark, tmp_path, *job_args).collect()
        rows_by_key = {row[0] if keys == 1 else row[:keys]: row[keys:] for row in rows}
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    return run_job


def ads(*rows: tuple) -> dict[str, list[tuple]]:
    return {"ads": [(row_id, *row) for row_id, row in enumerate(rows)]}


def make_feature_log(*rows: tuple) -> dict[str, list[tuple]]:
    """Build a feature log from (stage, first feature, label, score) tuples. The other features are constant."""
    return {
        "feature_log": [
            (
                row_id,
                DAY,
                stage,
                "web",
                [first_feature, 5, 0, 100, 0, 0, 0, 0],
                None,
                label,
                0,
                score,
            )
            for row_id, (stage, first_feature, label, score) in enumerate(rows)
        ]
    }


def make_salary_record(
    serial_no: int,
    emp_id: int | None = 1,
    age: str | None = "30",
    gender: str | None = "F",
) -> tuple:
    return serial_no, emp_id, DAY, age, gender, "school", "clerk", 1.0, 100.0


def test_campaign_benchmarks(run):
    # Pooled: 40 clicks, 320 impressions and a cost of 80, so CTR is 1/8 and CPC is 2. The four non-null CTRs average 9/64.
    tables = ads(
        *[("a", 8, 32, 8)] * 2,
        ("b", 16, 64, 16),
        (None, 8, 128, 40),
        ("c", 0, 64, 8),
        ("d", None, 0, 0),
    )
    top_ranked = (0.25, 1.0, True, True, False, False, 1, 1)
    assert run("campaign_benchmarks", tables) == {
        "a": top_ranked,
        "b": top_ranked,
        None: (0.0625, 5.0, False, False, True, True, 3, 3),
        "c": (0.0, None, False, False, False, False, None, None),
        "d": (None, None, False, False, False, False, None, None),
    }


def test_campaign_mean_ratios(run):
    tables = ads(
        ("b", 8, 16, 13),
        ("B", 8, 16, 13),
        ("a", 1, 1, 4),
        ("a", 0, 0, 9),
        ("c", 1, 1, None),
        (None, 1, 1, 99),
    )
    assert run("campaign_mean_ratios", tables) == {
        "B": (1, 0.5, 1.62, 1, False),
        "b": (1, 0.5, 1.62, 2, False),
        "a": (2, 0.5, 2.0, None, True),
        "c": (1, 1.0, None, None, False),
    }


def test_sql_script_results(run):
    result = run(
        "sql_script_answers",
        ads((None, 1, 2, 3), ("z", 1, 2, 1), ("z", 1, 2, 1), ("y", 0, 5, None)),
        keys=2,
    )
    by_campaign = {
        "clicks": (1, 2, 0),
        "ctr_percent": (50, 50, 0),
        "cpc": (3, 1, None),
        "cost_share": (60, 40, None),
    }
    assert {key: value for key, (value,) in result.items()} == {
        ("rows_before", None): 0,
        ("rows_after", None): 4,
        **{
            (metric, key): value
            for metric, values in by_campaign.items()
            for key, value in zip((None, "z", "y"), values)
        },
        ("top_ctr", "z"): 0.5,
        ("above_mean_ctr", "z"): 0.5,
        ("above_mean_ctr", None): 0.5,
    }


def test_employee_pay_comparisons(run):
    # Mean pay is 30 company-wide and 20 in department x. The reference employee (lowest matching id) earns 40.
    employees = [
        ("Orvel Tasmik", "y", 40),
        ("Orvel Tasmik", "x", 10),
        ("p", "x", 20),
        ("q", "x", 30),
        ("r", None, 50),
    ]
    employees += [("s", "x", math.inf), ("t", "x", None)]
    rows = [
        (emp_id, name, 30, "X", None, dept, "c", pay)
        for emp_id, (name, dept, pay) in enumerate(employees)
    ]
    assert run("employee_pay_comparisons", {"employees": rows}) == {
        0: (*employees[0], False, True, False),
        3: (*employees[3], True, False, False),
        4: (*employees[4], False, True, True),
    }


def test_customer_price_maps(run):
    sales = [
        (9, "a", 1, 99, 1),
        (1, "a", 2, 10, 1),
        (1, "b", 2, 50, 1),
        (2, "b", 2, 11, 1),
        (2, "b", 2, 12, 1),
    ]
    sales += [
        (3, "B", 1, 12, 1),
        (4, "B", 3, math.nan, 1),
        *[(5, "a", 1, -1, 2)] * 2,
        (6, "a", 1, 70, None),
    ]
    rows = [
        (invoice_no, code, "d", 1, DAY.replace(day=day), price, customer_id, "X")
        for invoice_no, code, day, price, customer_id in sales
    ]
    assert run("customer_price_maps", {"retail_lines": rows}) == {
        1: (3, ["B", "b"], ["B", "b"], [12, 12]),
        2: (1, [], ["a"], [-1]),
    }


def test_large_price_does_not_overflow(run):
    rows = [
        (invoice_no, "a", "d", 1, DAY, price, 1, "X")
        for invoice_no, price in enumerate([1e17, 0.285, -1e17])
    ]
    assert {
        row[-1] for row in run("retail_top_customers", {"retail_lines": rows}).values()
    } == {0.29}


def test_key_integrity(run):
    tables = {
        "claimants": [(case_num, 0, 0, 0, 0, 1.0, 1.0) for case_num in (4, 4, 4, 5)],
        "salary_records": [
            make_salary_record(1, 9),
            make_salary_record(1, 9),
            make_salary_record(2, None),
            make_salary_record(3, 1),
        ],
        "employees": [(1, "p", 30, "X", None, "x", "c", 1.0)],
        "customer": [(1, "c", 0, 0.0, "m")],
        "orders": [
            (order_id, customer_id, "O", 1.0, DAY, "p")
            for order_id, customer_id in enumerate([1, None, 7])
        ],
    }
    assert run("key_integrity_report", tables, keys=3) == {
        ("claimants", "casenum", 4): ("duplicate", 3),
        ("salary_records", "serial_no", 1): ("duplicate", 2),
        ("salary_records", "emp_id", 9): ("orphan", 2),
        ("orders", "o_custkey", 7): ("orphan", 1),
    }


def test_margin_robustness(run):
    # The margin is 0.4 * (first_feature - 11), and the two perturbations shift it by 0.65 and 1.04.
    rows = [(12, 1), (13, 1), (20, 1), (9, 0), (12, 0), (12, None)]
    log = make_feature_log(
        *[("prod", first_feature, label, None) for first_feature, label in rows],
        ("train", 12, 1, None),
    )
    assert run("margin_robustness", log) == {5: (5, 0.8, 0.6, 1), 8: (5, 0.8, 0.2, 3)}


def test_error_analysis(run):
    # The in-distribution range of the first feature is 1 to 99, inclusive.
    prod_rows = [
        (1, 0, 0.5),
        (99.5, 1, 0.25),
        (0, 0, 0.75),
        (50, 1, 0.25),
        (200, 1, 1.0),
        (0, 1, None),
        (0, -1, 0.9),
    ]
    log = make_feature_log(
        ("train", 0, None, None),
        ("train", 100, 1, None),
        *[("prod", *row) for row in prod_rows],
    )
    assert run("error_analysis", log) == {5: (2, 2, 2, 0.5, 0.5, 0.625)}


def test_returns_one_row_per_feature_and_scaler_without_production_data(run):
    log = make_feature_log(("train", 0, 0, None), ("train", 1, 1, None))
    assert run("drift_monitoring_run", log) == dict.fromkeys(
        range(8), (0, None, None, None, None, 0)
    )
    assert (
        list(run("multiclass_scaler_study", log).values())
        == [(0, None, None, None, 0, None, None)] * 4
    )


def test_cleaning_reports_missing_counts_for_every_column(run, tmp_path):
    rows = [
        make_salary_record(1, None),
        make_salary_record(1, None),
        make_salary_record(2, age="n/a"),
    ]
    assert len(run("salary_records_cleaning", {"salary_records": rows}, tmp_path)) == 2
    quality_report = report(tmp_path)
    assert (quality_report["repeated_rows"], len(quality_report["missing"])) == (1, 9)
    assert {
        column: count for column, count in quality_report["missing"].items() if count
    } == {"emp_id": 2, "age": 1}


def test_numeric_text_conversion(spark, run, tmp_path):
    ages = {
        "5.": 5,
        "\t-.5e1\x0b": -5,
        "-InF": -math.inf,
        "+infinity": math.inf,
        "1e-999": 0,
    }
    ages |= dict.fromkeys(
        [
            " inf",
            "NaN",
            "1,000",
            "1d",
            " ",
            "",
            None,
            "1e999",
            "\xa01",
            ".",
            "0x1p1",
            "١",
        ]
    )
    genders = ["", None, *[" 1 "] * len(ages)]
    rows = [
        make_salary_record(i, age=age, gender=genders[i]) for i, age in enumerate(ages)
    ]
    result = run("numeric_text_conversion", {"salary_records": rows}, tmp_path, keys=2)
    for i, (age, parsed_age) in enumerate(ages.items()):
        assert result["coerce", i] == (
            parsed_age,
            None,
            None,
            genders[i],
            None,
            "school",
            None,
            "clerk",
        )
        assert result["ignore", i] == (
            None,
            age,
            1 if i > 1 else None,
            None,
            None,
            "school",
            None,
            "clerk",
        )
    dtypes = dict(VersionedFolder(spark, f"{tmp_path}/ignore").read().dtypes)
    assert (dtypes["age"], dtypes["gender"], len(dtypes)) == ("string", "double", 9)


def test_salary_model_handles_high_cardinality_education_column(
    spark, data_dir, tmp_path
):
    rows = [
        (
            i,
            1,
            DAY,
            "30",
            "F",
            f"level {i % 1_100}",
            "clerk",
            i % 13,
            10 * (i % 1_100) + i % 13,
        )
        for i in range(13_200)
    ]
    input_dir = write_rows(tmp_path, "salary_records", rows, like=data_dir)
    result = frame(discover_jobs()["salary_model_comparison"](spark, input_dir))
    assert_allclose(result.full_prediction, result.salary, atol=1e-5)
