"""Evaluate a grid of decision thresholds and select the best one for each policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lag, min_by, when

from tallywick.functions.columns import ColumnOrName, as_columns, sort_key
from tallywick.functions.numeric import clamp
from tallywick.operators.evaluation import score_bin_index, select_label_and_score


def sweep_thresholds(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName,
    steps: int = 500,
    by: Sequence[str] = (),
    false_positive_cost: float = 1,
    false_negative_cost: float = 5,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, FPR, F1 and cost at each threshold ``step / steps``.

    A single scan bins the scores between adjacent thresholds. All metrics are derived from the bin counts, so the
    data per group is bounded by the grid size. Metrics with a zero denominator are 0.
    """
    step = score_bin_index(clamp("score", -1.0 / steps, 1.0), steps).alias("step")
    bin_counts = select_label_and_score(df, label, score, by).groupBy(
        *as_columns(by), step
    )
    bin_counts = bin_counts.agg(
        expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")
    )
    histograms_df = bin_counts.groupBy(as_columns(by)).agg(
        expr("collect_list(struct(step, pos, neg)) AS intervals"),
        expr("coalesce(sum(pos), 0) AS positives"),
        expr("coalesce(sum(neg), 0) AS negatives"),
    )

    def count_predicted_positives(field: str) -> Column:
        return expr(
            f"aggregate(intervals, 0L, (total, each) -> total + if(each.step >= step, each.{field}, 0))"
        )

    confusion_df = (
        histograms_df.withColumn("step", expr(f"explode(sequence(0, {steps}))"))
        .withColumns(
            {
                "tp": count_predicted_positives("pos"),
                "fp": count_predicted_positives("neg"),
            }
        )
        .withColumns({"tn": expr("negatives - fp"), "fn": expr("positives - tp")})
    )
    return confusion_df.select(
        *as_columns(by),
        "step",
        expr(f"step / {steps} AS threshold"),
        "tn",
        "fp",
        "fn",
        "tp",
        expr("coalesce(try_divide(tp, tp + fp), 0) AS precision"),
        expr("coalesce(try_divide(tp, tp + fn), 0) AS recall"),
        expr("coalesce(try_divide(fp, fp + tn), 0) AS fpr"),
        expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1"),
        (false_positive_cost * col("fp") + false_negative_cost * col("fn")).alias(
            "cost"
        ),
    )


def select_thresholds(
    sweep_df: DataFrame, recall_target: float = 0.95
) -> dict[str, float | None]:
    """Select the best threshold for each policy, breaking ties by the lowest threshold.

    ``recall`` maximizes precision among thresholds that meet ``recall_target``, and is None if none do. ``cost``
    minimizes cost, and ``f1`` maximizes F1.
    """

    def argmin_threshold(metric: Column) -> Column:
        return min_by("threshold", when(metric.isNotNull(), sort_key([metric, "step"])))

    thresholds_df = sweep_df.agg(
        argmin_threshold(when(col("recall") >= recall_target, -col("precision"))).alias(
            "recall"
        ),
        argmin_threshold(col("cost")).alias("cost"),
        argmin_threshold(-col("f1")).alias("f1"),
    )
    return thresholds_df.first().asDict()


def grid_auc(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trapezoidal ROC AUC from a sweep without adding endpoints. The AUC is null if a class is missing."""
    window = Window.partitionBy(as_columns(by)).orderBy(desc("step"))
    trapezoid_area = (
        (col("fpr") - lag("fpr").over(window))
        * (col("recall") + lag("recall").over(window))
        / 2
    )
    auc = expr(
        "if(max(tp + fn) > 0 AND max(fp + tn) > 0, sum(strip), NULL) AS grid_auc"
    )
    return sweep_df.withColumn("strip", trapezoid_area).groupBy(as_columns(by)).agg(auc)
