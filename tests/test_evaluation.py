"""Test evaluation metrics, request validation and model artifacts on hand-written input. All requests are synthetic."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from tallywick.functions.numeric import sigmoid
from tallywick.models.artifacts import InvalidArtifact, ServedModel, ThresholdPolicy
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.serving import score_requests, validate_requests
from tallywick.operators.evaluation import (
    RocCurve,
    classification_report,
    confusion_matrix,
    score_bin_index,
    regression_metrics,
)
from tallywick.operators.thresholds import grid_auc, select_thresholds, sweep_thresholds
from tests.tables import make_df_from_columns, frame, make_df_from_rows

MODEL = {
    "model_version": "1",
    "schema_version": "v",
    "n_features": 2,
    "weights": [2, -1],
    "bias": -0.4,
    "mu": [1, 0],
    "sigma": [2, 1],
}


def test_bins_scores_at_and_adjacent_to_thresholds(spark):
    thresholds = np.arange(501) / 500
    scores = np.concatenate(
        [thresholds, np.nextafter(thresholds, -1), np.nextafter(thresholds, 2)]
    )
    result = frame(
        make_df_from_columns(spark, score=scores).select(
            score_bin_index("score", 500).alias("step")
        )
    )
    assert (
        result.step.tolist()
        == (np.searchsorted(thresholds, scores, side="right") - 1).tolist()
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    scores = [
        ("tied", 1, 0.5),
        ("tied", 0, 0.5),
        ("tied", 1, 0.9),
        ("lone", 1, 0.2),
        ("lone", 1, 0.7),
    ]
    df = make_df_from_rows(spark, scores, "model string, y int, p double")
    roc = RocCurve(df, "y", "p", ["model"])
    assert dict(roc.area().collect()) == {"tied": 0.75, "lone": None}
    single_class_points = frame(roc.points().where("model = 'lone'"), "point")
    assert single_class_points[["threshold", "tpr", "fpr"]].to_numpy().tolist() == [
        [0.7, 0, 0],
        [0.2, 0.5, 0],
        [-math.inf, 1, 0],
    ]
    auc_by_model = dict(
        grid_auc(sweep_thresholds(df, "y", "p", 10, ["model"]), ["model"]).collect()
    )
    assert auc_by_model == {"tied": 0.75, "lone": None}


def test_sweep_on_empty_input_selects_no_recall_threshold(spark):
    sweep_df = sweep_thresholds(
        make_df_from_rows(spark, [], "y int, p double"), "y", "p", steps=4
    )
    assert sweep_df.count() == 5 and select_thresholds(sweep_df) == {
        "recall": None,
        "cost": 0,
        "f1": 0,
    }


def test_classification_report_with_absent_class(spark):
    df = make_df_from_rows(
        spark, [(0, 0), (0, 1), (0, 0), (1, 1)], "truth int, guess int"
    )
    result = frame(
        classification_report(confusion_matrix(df, "truth", "guess"), [0, 1, 2]), "item"
    ).set_index("item")
    assert result.f1.tolist() == pytest.approx(
        [0.8, 2 / 3, 0, (0.8 + 2 / 3) / 3, (3 * 0.8 + 2 / 3) / 4]
    )
    assert result.support.tolist() == [
        3,
        1,
        0,
        4,
        4,
    ] and result.accuracy.tolist() == pytest.approx([0.75] * 5)


def test_regression_metrics_with_all_zero_target(spark):
    result = regression_metrics(
        make_df_from_rows(spark, [(0, 1), (0, -3)], "y double, p double"), "y", "p", 1
    ).first()
    assert result == (2, 5, math.sqrt(5), 2, None, None, None)


def test_request_validation_reports_first_failed_rule(spark):
    def make_body(features, version='"v"', extra_fields=""):
        return f'{{"schema_version": {version}, "features": {features}{extra_fields}}}'

    valid_body = make_body("[1, 2]")
    cases = {
        None: [
            valid_body,
            f"\n {valid_body} ",
            valid_body.ljust(8192),
            make_body(
                "[-999999.9, 1e-400]", extra_fields=', "extra": {"features": []}'
            ),
        ],
        "too_large": [
            valid_body.ljust(8193),
            make_body("[1, 2]", extra_fields=f', "note": "{"é" * 4100}"'),
        ],
        "malformed": [
            *(
                None,
                "",
                "null",
                "7",
                '"text"',
                f"[{valid_body}]",
                valid_body[:-1],
                valid_body.replace('"', "'"),
            ),
            *(
                valid_body + suffix
                for suffix in (" x", "]", "}", ",{}", valid_body, ',{"_seal":"1"}]')
            ),
            *map(
                make_body,
                (
                    "[]",
                    "null",
                    "3",
                    '["1", 2]',
                    '["NaN", 2]',
                    '["Infinity"]',
                    '[NaN, "NaN"]',
                ),
            ),
            *map(
                make_body,
                (
                    "[null, 2]",
                    "[null]",
                    "[NaN, null]",
                    "[true, 2]",
                    "[[1], 2]",
                    "[01, 2]",
                    '["", 2]',
                ),
            ),
            *(make_body("[1, 2]", version) for version in ("1.0", "null", '["v"]')),
            *map(
                make_body,
                (
                    "[+INF, 2]",
                    "[-INF, 2]",
                    "[+Infinity, 2]",
                    '[1, 2], "x": +INF',
                    r'[1, 2], "\\": -INF',
                ),
            ),
        ],
        "not_finite": [
            make_body("[NaN]", '"w"'),
            make_body("[1, Infinity]"),
            make_body("[-Infinity, 1]"),
            make_body("[1e999, 1]"),
        ],
        "wrong_version": [
            make_body("[1]", '"V"'),
            make_body("[1, 2]", '"v "'),
            make_body("[1, 2]", r'"\" +INF"'),
        ],
        "wrong_length": [make_body("[1e7]"), make_body("[1, 2, 3]")],
        "magnitude": [
            make_body("[1e6, 0]"),
            make_body("[0, -1000000]"),
            make_body(f"[{'9' * 50}, 0.{'1' * 37}]"),
        ],
    }
    df = make_df_from_rows(
        spark,
        [(body, error) for error, bodies in cases.items() for body in bodies],
        "body string, expected string",
    )
    assert (
        validate_requests(df, "body", "v", 2).where("NOT error <=> expected").collect()
        == []
    )


def test_scoring_uses_model_artifact_and_rejects_overflow(spark):
    bodies = [
        (json.dumps({"schema_version": "v", "features": features}),)
        for features in ([1, 0], [5, 1e5], [1])
    ]
    served_model = ServedModel.parse(
        json.dumps({**MODEL, "sigma": [2, 1e-305]}).encode()
    )
    scored_df = score_requests(
        make_df_from_rows(spark, bodies, "body string"), "body", served_model
    )
    result = scored_df.select("accepted", "error", sigmoid("margin"))
    assert result.collect() == [
        (True, None, pytest.approx(0.401312, abs=1e-6)),
        (False, "prediction_not_finite", None),
        (False, "wrong_length", None),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"bias": None},
        {"n_features": 3},
        {"n_features": 0},
        {"mu": [1]},
        {"sigma": [1, 0]},
        {"weights": [1, math.nan]},
        {"bias": "1"},
    ],
)
def test_rejects_invalid_model_artifact(change):
    with pytest.raises(InvalidArtifact):
        ServedModel.parse(json.dumps({**MODEL, **change}).encode())


def test_invalid_model_is_not_saved(spark, tmp_path):
    model = LinearModel(Scaling.identity(2), np.array([1.0, np.inf]), 0.0)
    with pytest.raises(InvalidArtifact):
        ServedModel(model, "1", "v").save(spark, f"{tmp_path}/model.json")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "change",
    [
        {"threshold": 1.01},
        {"threshold": math.nan},
        {"policy_version": None},
        {"effective_from": "soon"},
    ],
)
def test_rejects_invalid_threshold_policy(change):
    assert (
        ThresholdPolicy.parse(b'{"policy_version": "1", "threshold": 0}').metric_used
        == "unknown"
    )
    with pytest.raises(InvalidArtifact):
        ThresholdPolicy.parse(
            json.dumps({"policy_version": "1", "threshold": 0.5, **change}).encode()
        )
