"""Classifier evaluation and decision threshold selection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywick.functions.columns import text_at
from tallywick.functions.numeric import clamp, sigmoid
from tallywick.models.artifacts import ServedModel, ThresholdPolicy
from tallywick.models.logistic import fit_logistic
from tallywick.operators.evaluation import (
    RocCurve,
    accuracy_under_shift,
    has_extreme_feature,
    calibration,
    classification_report,
    confusion_matrix,
    error_breakdown,
    predicted,
    roc_area,
    binary_classification_metrics,
)
from tallywick.operators.splits import (
    TEST,
    VALIDATION,
    SplitSpec,
    build_split_columns,
    filter_split,
    random_order,
)
from tallywick.operators.thresholds import grid_auc, select_thresholds, sweep_thresholds
from tallywick.plans.feature_log import (
    FEATURES,
    PROD,
    TRAIN,
    filter_by_stage,
    labelled_rows,
    read_logged_scores,
    read_valid_rows,
    with_features,
)
from tallywick.plans.serving import LOGISTIC_MODEL_FILE, read_serving_artifact
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput

__all__ = [
    "calibration_bins",
    "error_analysis",
    "margin_robustness",
    "per_class_report",
    "roc_curve_points",
    "score_quality_summary",
    "threshold_policy_build",
    "threshold_study",
    "threshold_sweep",
]

# Cost of a false negative relative to a false positive.
FALSE_NEGATIVE_COST = 10


def threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the logged scores at 501 thresholds, flag the best for recall, cost and F1, and export the sweep."""
    scores = read_logged_scores(spark, data_dir)
    sweep = checkpoint(
        sweep_thresholds(
            scores, "y_true", "y_score", false_negative_cost=FALSE_NEGATIVE_COST
        )
    )
    best_thresholds = select_thresholds(sweep)
    flagged_sweep = sweep.withColumns(
        {
            f"best_for_{name}": col("threshold").eqNullSafe(best_thresholds[name])
            for name in best_thresholds
        }
    )
    JobOutput(spark, "threshold_sweep", output_dir).csv(
        "threshold_sweep", flagged_sweep
    )
    return flagged_sweep


def roc_curve_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and export the full ROC curve of the logged scores, with one point per distinct score."""
    points = checkpoint(
        RocCurve(read_logged_scores(spark, data_dir), "y_true", "y_score").points()
    )
    JobOutput(spark, "roc_curve_points", output_dir).csv(
        "roc", points.select("fpr", "tpr", "threshold")
    )
    return points


def score_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise logged scores by stage: confusion matrix at 0.5, exact and grid ROC AUC, log loss and Brier score."""
    scores = read_logged_scores(spark, data_dir)
    group_columns = ["stage"]
    return (
        binary_classification_metrics(scores, "y_true", "y_score", group_columns)
        .join(
            RocCurve(scores, "y_true", "y_score", group_columns).area(), group_columns
        )
        .join(
            grid_auc(
                sweep_thresholds(scores, "y_true", "y_score", by=group_columns),
                group_columns,
            ),
            group_columns,
        )
        .select(
            "stage", "tn", "fp", "fn", "tp", "roc_auc", "grid_auc", "log_loss", "brier"
        )
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support at threshold 0.5, with macro and weighted averages."""
    return classification_report(
        confusion_matrix(
            read_logged_scores(spark, data_dir), "y_true", predicted("y_score")
        ),
        [0, 1],
    )


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare the logged probabilities with the observed positive rate, in equal-width bins."""
    return calibration(read_logged_scores(spark, data_dir), "y_true", "y_score", bins)


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count production errors by type, and how many have a feature outside the training set's percentile bounds."""
    is_extreme = has_extreme_feature(
        filter_by_stage(read_valid_rows(spark, data_dir), TRAIN), FEATURES
    )
    return error_breakdown(
        filter_by_stage(with_features(read_logged_scores(spark, data_dir)), PROD),
        "y_true",
        "y_score",
        is_extreme,
    )


def margin_robustness(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    eps_tenths: Sequence[int] = (5, 8),
) -> DataFrame:
    """Measure the served model's accuracy drop when every production row is perturbed toward the wrong class."""
    model = ServedModel.parse(
        read_serving_artifact(spark, model_path, LOGISTIC_MODEL_FILE)
    ).model
    metrics = accuracy_under_shift(
        filter_by_stage(labelled_rows(spark, data_dir), PROD),
        "y_true",
        model.margin(FEATURES[: len(model.weights)]),
        np.linalg.norm(model.raw_weights),
        [tenths / 10 for tenths in eps_tenths],
    )
    return metrics.selectExpr(
        "int(rint(distance * 10)) AS eps_tenths", "* EXCEPT (distance)"
    )


def threshold_policy_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    policy_version: str = "1.0",
) -> DataFrame:
    """Score the labelled rows with the served model, and publish the best of 19 thresholds by F1.

    Writes ``threshold_policy.json`` for ``logistic_request_scoring`` to load, and exports the ROC curve and sweep.
    """
    output = JobOutput(spark, "threshold_policy_build", output_dir)
    model = ServedModel.parse(
        read_serving_artifact(spark, model_path, LOGISTIC_MODEL_FILE)
    ).model
    margins = labelled_rows(spark, data_dir).select(
        "y_true", model.margin(FEATURES[: len(model.weights)]).alias("margin")
    )
    scores = margins.withColumn("score", sigmoid(clamp("margin", -50.0, 50.0)))
    roc = RocCurve(scores, "y_true", "score")
    auc = roc.area().first()[0]
    sweep = checkpoint(
        sweep_thresholds(scores, "y_true", "score", steps=20).where(
            "step BETWEEN 1 AND 19"
        )
    )
    best_threshold = select_thresholds(sweep)["f1"]
    today = datetime.now(timezone.utc).date().isoformat()
    ThresholdPolicy(policy_version, best_threshold, "f1", auc, today).save(
        spark, output.path("threshold_policy.json")
    )
    sweep_columns = ["threshold", "precision", "recall", "f1"]
    output.report(
        roc=lambda: output.csv("roc", roc.points().select("fpr", "tpr", "threshold")),
        sweep=lambda: output.csv("threshold_sweep", sweep.select(sweep_columns)),
    )
    return sweep.select(
        "step",
        *sweep_columns,
        (col("threshold") == best_threshold).alias("chosen"),
        lit(auc).cast("double").alias("validation_auc"),
    )


def threshold_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic model using a stratified 60/20/20 split, and select thresholds on the validation set.

    Saves the split assignments, the test scores and the sweep, and reports metrics on the held-out test set.
    """
    output = JobOutput(spark, "threshold_study", output_dir)
    labelled = labelled_rows(spark, data_dir)
    split_spec = SplitSpec(
        random_order(["row_id"]),
        lambda n: [round(n / 5), 2 * round(n / 5)],
        stratified=True,
    )
    (split_index,) = build_split_columns(labelled, [split_spec], "y_true")
    labelled = labelled.withColumn(
        "split", text_at([TEST, VALIDATION, TRAIN], split_index)
    )
    score = fit_logistic(filter_split(labelled, TRAIN), FEATURES, "y_true").probability(
        FEATURES
    )
    scored = output.table(
        "splits",
        labelled.select("row_id", "y_true", "split", score.alias("score")),
        partition_by=["split"],
    )

    sweep = checkpoint(
        sweep_thresholds(
            filter_split(scored, VALIDATION),
            "y_true",
            "score",
            false_negative_cost=FALSE_NEGATIVE_COST,
        )
    )
    best_thresholds = select_thresholds(sweep)
    test_scores = filter_split(scored, TEST)
    output.report(
        thresholds=best_thresholds,
        test_at_half=binary_classification_metrics(
            test_scores, "y_true", "score"
        ).first,
        test_roc_auc=lambda: roc_area(test_scores, "y_true", "score"),
        sweep=lambda: output.csv("threshold_sweep", sweep),
        test_scores=lambda: output.csv(
            "test_scores", test_scores.selectExpr("y_true", "score AS y_score")
        ),
    )
    return scored.withColumns(
        {
            f"{policy}_threshold": lit(threshold).cast("double")
            for policy, threshold in best_thresholds.items()
        }
    )
