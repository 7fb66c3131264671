"""Tests for the expected results, side outputs and approximation error bounds of the reporting jobs."""

from __future__ import annotations

import hashlib
import math
from importlib.resources import files

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pandas.testing import assert_frame_equal

from tallywick.__main__ import main
from tallywick.jobs import discover_jobs
from tallywick.plans import (
    advertising,
    governance,
    homes,
    orders,
    retail,
    score_quality,
    serving,
    staff,
    visits,
)
from tallywick.sources.versions import VersionedFolder
from tests.tables import assert_same_rows, frame, load, report, run_duckdb, write_rows


def assert_within_rank_error(
    values: pd.Series, probability: float, estimate: float
) -> None:
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_cli_writes_scorecard_for_small_account(spark, data_dir, tmp_path):
    ads = [
        (1, "a", 470, 20600, 1280),
        (2, "b", 130, 21000, 670),
        (3, "c", 700, 23000, 1000),
        (4, "c", 50, 500, 370),
        (5, "d", 275, 12200, 640),
        (6, "idle", 0, 0, None),
        (7, None, 9, 9, 9),
    ]
    main(
        [
            "--input",
            write_rows(tmp_path / "in", "ads", ads, like=data_dir),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    summary = pd.concat(
        map(pd.read_csv, tmp_path.glob("out/campaign_summary/*/*.csv"))
    ).set_index("campaign")
    best_metrics = summary.loc[
        "c", ["ctr", "cpc", "spend_share", "efficiency_score"]
    ].tolist()
    assert best_metrics == pytest.approx(
        [750 / 23500, 1370 / 750, 100 * 1370 / 3960, 750 / 23500 / (1370 / 750)]
    )
    assert summary.index[summary.to_scale].tolist() == ["c"] and summary.index[
        summary.to_pause
    ].tolist() == ["b"]
    assert summary.ctr_action.dropna().to_dict() == {
        "a": "review",
        "b": "pause",
        "c": "review",
        "d": "review",
    }
    assert VersionedFolder(spark, f"{tmp_path}/out/result").read().count() == 5


def test_reads_input_table_from_csv(spark, tmp_path):
    (tmp_path / "ads.csv").write_text(
        "id,campaign,clicks,impressions,cost\n1,a,320,10000,520\n2,,0,0,\n"
    )
    assert sorted(advertising.ad_metrics_export(spark, str(tmp_path)).collect()) == [
        (1, "a", 320, 10000, 520, 0.032, 1.62, 52),
        (2, None, 0, 0, None, 0, 0, 0),
    ]


def test_cli_lists_jobs_and_rejects_unknown_parameters(capsys):
    main(["--list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    with pytest.raises(SystemExit):
        main(
            [
                "calibration_bins",
                "--input",
                "in",
                "--output",
                "out",
                "--set",
                "colour=red",
            ]
        )
    assert "no parameter colour" in capsys.readouterr().err


def test_country_report_accounts_for_all_dropped_rows(spark, data_dir, tmp_path):
    lines = load(data_dir, "retail_lines").replace([np.inf, -np.inf], np.nan)
    retained_count = frame(
        retail.retail_country_report(spark, data_dir, tmp_path)
    ).lines.sum()
    assert report(tmp_path) == {
        "missing_before": lines.isna().sum().to_dict(),
        "missing_after": dict.fromkeys(lines.columns, 0),
        "incomplete_lines_dropped": len(lines) - len(lines.dropna()),
        "repeated_lines_dropped": len(lines.dropna()) - retained_count,
    }


@pytest.mark.parametrize(
    ("name", "export", "columns"),
    [
        ("ad_metrics_export", "ad_metrics", ["ad_id", "campaign", "ctr", "cpc", "cpm"]),
        ("roc_curve_points", "roc", ["fpr", "tpr", "threshold"]),
        ("threshold_sweep", "threshold_sweep", ["threshold", "f1", "best_for_cost"]),
    ],
)
def test_csv_export_matches_job_result(
    spark, data_dir, tmp_path, name, export, columns
):
    result = frame(discover_jobs()[name](spark, data_dir, tmp_path))
    exported = pd.concat(
        pd.read_csv(path, float_precision="round_trip")
        for path in tmp_path.glob(f"{export}/*/*.csv")
    )
    assert_frame_equal(
        *(
            pdf[columns].fillna(np.nan).sort_values(columns, ignore_index=True)
            for pdf in (exported, result)
        ),
        check_dtype=False,
        check_exact=True,
    )
    assert "store_no" not in exported


def test_click_log_report_counts_missing_values_duplicates_and_clickers_above_mean_age(
    spark, data_dir, tmp_path
):
    visits.click_log_report(spark, data_dir, tmp_path)
    log = (
        load(data_dir, "ad_visits")
        .drop(columns="row_no")
        .replace([np.inf, -np.inf], np.nan)
    )
    exported = pd.concat(map(pd.read_csv, tmp_path.glob("capped_log/*/*.csv")))
    metrics = report(tmp_path)
    assert metrics["quality"] == {
        "rows": len(log),
        "repeated_rows": log.duplicated().sum(),
        "missing": log.isna().sum().to_dict(),
    }
    assert metrics["clickers_above_mean_age"] == len(
        exported.query("clicked_on_ad == 1 and age > age.mean()")
    )
    assert len(exported) == len(log) and {"hour", "gender"} <= set(exported)


def test_order_report_identifies_largest_order(spark, data_dir, tmp_path):
    orders.customer_order_report(spark, data_dir, tmp_path)
    orders_pdf = load(data_dir, "orders")
    orders_pdf = orders_pdf[
        orders_pdf.o_custkey.isin(load(data_dir, "customer").c_custkey)
    ]
    amounts = orders_pdf.o_totalprice
    assert report(tmp_path) == {
        "largest_order_customer": orders_pdf.o_custkey[amounts.idxmax()],
        "largest_order": amounts.max(),
        "largest_minus_mean_order": pytest.approx(amounts.max() - amounts.mean()),
    }


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    ads = load(data_dir, "ads")
    result = frame(
        advertising.approximate_quantiles(spark, data_dir), "column_name", "percent"
    )
    assert len(result) == 21
    for row in result.itertuples():
        assert row.n == ads[row.column_name].count()
        assert_within_rank_error(
            ads[row.column_name].dropna(), row.percent / 100, row.value
        )


def test_approximate_outlier_capping_uses_reported_quartiles(spark, data_dir):
    result = frame(retail.approximate_outlier_capping(spark, data_dir))
    assert len(result) == len(load(data_dir, "retail_lines"))
    ((q1, q3),) = result[["q1", "q3"]].drop_duplicates().to_numpy()
    assert_within_rank_error(result.unit_price.dropna(), 0.25, q1)
    assert_within_rank_error(result.unit_price.dropna(), 0.75, q3)
    assert_allclose(
        result.capped_price,
        result.unit_price.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
        rtol=0,
    )
    assert (
        result.is_outlier == ((result.capped_price - result.unit_price).abs() > 0)
    ).all()


def test_density_curves_approximate_exact_kde(spark, data_dir):
    homes_pdf = load(data_dir, "homes")
    result = frame(homes.density_curves(spark, data_dir), "column_name", "point")
    assert set(result.column_name) == set(homes.NUMERIC_COLUMNS)
    for name, curve in result.groupby("column_name"):
        values = homes_pdf[name][np.isfinite(homes_pdf[name])].to_numpy(float)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        assert_allclose(curve.x, grid)
        assert_allclose(curve.density, exact, rtol=0, atol=1e-4 * exact.max())


def test_ad_hoc_sql_matches_duckdb(spark, data_dir, tmp_path):
    packaged_sql = (
        files("tallywick.plans")
        .joinpath("scripts", "above_their_peers.sql")
        .read_text()
    )
    assert_same_rows(
        governance.ad_hoc_sql(spark, data_dir).toArrow(),
        run_duckdb(data_dir, packaged_sql),
    )
    custom_sql = "SELECT emp_id FROM employees AS e WHERE age > (SELECT avg(age) FROM employees WHERE dept = e.dept); -- older"
    (tmp_path / "own.sql").write_text(custom_sql)
    assert_same_rows(
        governance.ad_hoc_sql(spark, data_dir, f"{tmp_path}/own.sql").toArrow(),
        run_duckdb(data_dir, custom_sql),
    )


def test_upsert_is_idempotent_after_interrupted_write(spark, data_dir, tmp_path):
    first_run = staff.salary_upsert(spark, data_dir, tmp_path).toArrow()
    # Simulate an interrupted write: a version with placeholder content and no commit marker.
    (tmp_path / "pay" / "v00000002-stopped").mkdir()
    (tmp_path / "pay" / "v00000002-stopped" / "part-0.parquet").write_text("cut off")
    assert_same_rows(
        staff.salary_upsert(spark, data_dir, tmp_path).toArrow(), first_run
    )


def test_click_log_export_overwrites_on_rerun(spark, data_dir, tmp_path):
    first_run = frame(visits.visit_csv_round_trip(spark, data_dir, tmp_path))
    rerun_df = visits.visit_csv_round_trip(
        spark, data_dir, tmp_path, infer_types=True, drop_index=True
    )
    assert rerun_df.count() == len(first_run) and rerun_df.columns == list(
        first_run.columns[1:]
    )
    assert dict(rerun_df.dtypes)["area_income"] == "double"
    headers = {
        path.read_text().split("\n")[0] for path in tmp_path.glob("click_log/*/*.csv")
    }
    assert headers == {",".join(visits.CSV_HEADER)}


def test_request_scoring_applies_built_threshold_policy(spark, data_dir, tmp_path):
    sweep = frame(
        score_quality.threshold_policy_build(
            spark, data_dir, tmp_path, policy_version="7"
        )
    )
    responses = frame(
        serving.logistic_request_scoring(
            spark, data_dir, policy_path=f"{tmp_path}/threshold_policy.json"
        )
    )
    responses = responses[responses.accepted]
    assert set(responses.threshold_version) == {"7"}
    assert (
        responses.label
        == (responses.probability >= sweep.threshold[sweep.chosen].item())
    ).all()


def test_linear_scoring_records_model_checksum(spark, data_dir, tmp_path):
    serving.linear_request_scoring(spark, data_dir, tmp_path)
    model_bytes = (
        files("tallywick.plans")
        .joinpath("served", serving.LINEAR_MODEL_FILE)
        .read_bytes()
    )
    assert report(tmp_path)["model_sha256"] == hashlib.sha256(model_bytes).hexdigest()
    with pytest.raises(FileNotFoundError):
        serving.linear_request_scoring(
            spark, data_dir, model_path=f"{tmp_path}/absent.json"
        )
