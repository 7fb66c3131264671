"""Model evaluation metrics over DataFrames of scored rows, optionally grouped by the ``by`` columns.

Binary labels are 0 or 1, and a score at or above the threshold predicts 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, rint, when

from tallywick.functions.columns import (
    ColumnOrName,
    as_column,
    as_columns,
    double_sql,
    quoted,
)
from tallywick.functions.numeric import clamp, normal_quantile
from tallywick.operators.joins import global_aggregate
from tallywick.operators.quantiles import quantiles
from tallywick.operators.ranking import with_competition_rank, with_running_totals
from tallywick.session import checkpoint

_LOG_LOSS_EPSILON = 1e-15
_CALIBRATION_EPSILON = 1e-12


def select_label_and_score(
    df: DataFrame, label: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *as_columns(by),
        as_column(label).alias("label"),
        as_column(score).alias("score"),
    )


def predicted(
    score: ColumnOrName, threshold: float = 0.5, strict: bool = False
) -> Column:
    """Return 1 where ``score >= threshold`` (``>`` if ``strict``), otherwise 0."""
    value = as_column(score)
    return (value > threshold if strict else value >= threshold).cast("int")


def score_bin_index(score: ColumnOrName, n_bins: int) -> Column:
    """Return the bin index: the largest ``i`` such that ``i / n_bins <= score`` in double precision."""
    value = as_column(score)
    nearest = rint(value * n_bins)
    return when(nearest / n_bins <= value, nearest).otherwise(nearest - 1).cast("int")


def regression_metrics(
    df: DataFrame,
    target: ColumnOrName,
    prediction: ColumnOrName,
    n_features: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute MSE, RMSE, MAE, MAPE (percent, over non-zero targets), R2 and adjusted R2. Undefined metrics are null."""
    return (
        select_label_and_score(df, target, prediction, by)
        .withColumn("error", expr("label - score"))
        .groupBy(as_columns(by))
        .agg(
            expr("count(*) AS n"),
            expr("avg(error * error) AS mse"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(abs(error)) AS mae"),
            expr("100 * avg(abs(try_divide(error, label))) AS mape"),
            expr("1 - try_divide(avg(error * error), var_pop(label)) AS r2"),
        )
        .withColumn(
            "adjusted_r2",
            expr(f"1 - try_divide((1 - r2) * (n - 1), n - {n_features + 1})"),
        )
    )


def with_normal_quantiles(df: DataFrame, value: str, key: str) -> DataFrame:
    """Add each row's rank by ``value`` (``position``) and its theoretical ``normal_quantile`` for a Q-Q plot.

    The plotting positions are Filliben's (1975) medians of the uniform order statistics.
    """
    median = expr(
        "CASE position WHEN _n THEN pow(0.5D, 1D / _n) WHEN 1 THEN 1 - pow(0.5D, 1D / _n) "
        "ELSE (position - 0.3175D) / (_n + 0.365D) END"
    )
    ranked_df = with_competition_rank(
        df, [value, key], "position", size="_n"
    ).withColumn("_median", median)
    return ranked_df.withColumn("normal_quantile", normal_quantile("_median")).drop(
        "_n", "_median"
    )


def accuracy(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    scored_df = select_label_and_score(df, label, prediction, by)
    return scored_df.groupBy(as_columns(by)).agg(
        expr("avg(int(label = score)) AS accuracy")
    )


def overall_accuracy(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName
) -> float | None:
    """Return the accuracy over all rows as a scalar."""
    return accuracy(df, label, prediction).first().accuracy


def confusion_matrix(
    df: DataFrame, label: ColumnOrName, prediction: ColumnOrName
) -> DataFrame:
    """Return the ``count`` of each observed (``label``, ``prediction``) pair, for any number of classes."""
    return df.groupBy(
        as_column(label).alias("label"), as_column(prediction).alias("prediction")
    ).count()


def classification_report(
    confusion_df: DataFrame, classes: Sequence[int] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, ``macro`` and ``weighted`` averages, and accuracy.

    ``confusion_df`` is the output of ``confusion_matrix``. All ``classes`` are included, even if absent from the data.
    Metrics with a zero denominator are 0.
    """
    counts_df = confusion_df.selectExpr(
        "stack(2, string(label), count, 0L, if(label = prediction, count, 0L), string(prediction), 0L, count, 0L) "
        "AS (item, support, called, correct)"
    )
    classes_df = confusion_df.sparkSession.range(1).select(
        explode(lit(list(classes)).cast("array<string>")).alias("item")
    )
    per_class_df = (
        counts_df.unionByName(classes_df, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            expr("coalesce(try_divide(sum(correct), sum(called)), 0) AS precision"),
            expr("coalesce(try_divide(sum(correct), sum(support)), 0) AS recall"),
            expr(
                "coalesce(try_divide(2 * sum(correct), sum(called + support)), 0) AS f1"
            ),
            expr("coalesce(sum(support), 0) AS support"),
        )
    )
    weighted_df = per_class_df.selectExpr(
        "stack(3, item, 1L, 'macro', 1L, 'weighted', support) AS (line, weight)",
        "* EXCEPT (item)",
    )
    means = [
        expr(f"coalesce(try_divide(sum(weight * {name}), sum(weight)), 0) AS {name}")
        for name in ("precision", "recall", "f1")
    ]
    report = checkpoint(
        weighted_df.groupBy(col("line").alias("item")).agg(
            *means, F.sum("support").alias("support")
        )
    )
    # Support-weighted recall equals accuracy.
    return report.withColumn(
        "accuracy",
        global_aggregate(report, expr("max(if(item = 'weighted', recall, NULL))")),
    )


def binary_classification_metrics(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute confusion matrix counts and accuracy at ``threshold``, plus log loss and Brier score."""
    scored_df = select_label_and_score(df, label, score, by).withColumns(
        {
            "called": predicted("score", threshold),
            "limited": clamp("score", _LOG_LOSS_EPSILON, 1 - _LOG_LOSS_EPSILON),
        }
    )
    return scored_df.groupBy(as_columns(by)).agg(
        expr("count_if(label = 0 AND called = 0) AS tn"),
        expr("count_if(label = 0 AND called = 1) AS fp"),
        expr("count_if(label = 1 AND called = 0) AS fn"),
        expr("count_if(label = 1 AND called = 1) AS tp"),
        expr("avg(int(label = called)) AS accuracy"),
        expr("avg(-ln(if(label = 1, limited, 1 - limited))) AS log_loss"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )


class RocCurve:
    """The exact ROC curve of each group. Scores are neither rounded nor binned, and tied scores share a threshold."""

    def __init__(
        self,
        df: DataFrame,
        label: ColumnOrName,
        score: ColumnOrName,
        by: Sequence[str] = (),
    ):
        by_score = select_label_and_score(df, label, score, by).groupBy(
            *as_columns(by), "score"
        )
        counts_df = checkpoint(
            by_score.agg(
                expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")
            )
        )
        sum_columns = {"pos": col("pos"), "neg": col("neg"), "scores": lit(1)}
        self._by = list(map(quoted, by))
        self._totals = counts_df.groupBy(self._by).agg(
            *[F.sum(value).alias(name) for name, value in sum_columns.items()]
        )
        self._steps = with_running_totals(counts_df, [-col("score")], sum_columns, by)

    def area(self) -> DataFrame:
        """Compute ``roc_auc``: the fraction of correctly ranked positive-negative pairs, with ties counting as half.

        The result is null for groups missing either class.
        """
        auc_expr = "try_divide(sum(neg * (pos_before + pos / 2)), double(max(pos_total)) * max(neg_total)) AS roc_auc"
        return self._steps.groupBy(self._by).agg(expr(auc_expr))

    def points(self) -> DataFrame:
        """Return one ROC point per distinct score, counting rows strictly above it, plus an endpoint at ``-inf``."""
        points_df = self._steps.selectExpr(
            *self._by,
            "scores_before AS point",
            "score",
            "pos_before",
            "neg_before",
            "pos_total",
            "neg_total",
        )
        endpoint_df = self._totals.selectExpr(
            *self._by, "scores", "double('-inf')", "pos", "neg", "pos", "neg"
        )
        return points_df.union(endpoint_df).selectExpr(
            *self._by,
            "coalesce(point, 0) AS point",
            "score AS threshold",
            "coalesce(pos_before, 0) AS tp",
            "coalesce(neg_before, 0) AS fp",
            "coalesce(try_divide(pos_before, pos_total), 0) AS tpr",
            "coalesce(try_divide(neg_before, neg_total), 0) AS fpr",
        )


def roc_area(df: DataFrame, label: ColumnOrName, score: ColumnOrName) -> float | None:
    """Return the ROC AUC over all rows as a scalar."""
    return RocCurve(df, label, score).area().first().roc_auc


def calibration(
    df: DataFrame, label: ColumnOrName, score: ColumnOrName, n_bins: int = 10
) -> DataFrame:
    """Compute the count, mean score and positive rate of each non-empty, equal-width, left-closed score bin."""
    scored_df = select_label_and_score(
        df, label, clamp(score, _CALIBRATION_EPSILON, 1 - _CALIBRATION_EPSILON)
    )
    return scored_df.groupBy(score_bin_index("score", n_bins).alias("bin")).agg(
        expr("count(*) AS n"),
        expr("avg(score) AS mean_score"),
        expr("avg(label) AS positive_rate"),
    )


def is_out_of_range(
    features: Sequence[str],
    lower_bounds: Sequence[float],
    upper_bounds: Sequence[float],
) -> Column:
    """Return true for rows with any feature strictly outside its bounds. An undefined range accepts all values."""
    conditions = [
        f"{quoted(name)} NOT BETWEEN {double_sql(low)} AND {double_sql(high)}"
        for name, low, high in zip(features, lower_bounds, upper_bounds, strict=True)
    ]
    return expr(f"coalesce({' OR '.join(conditions)}, false)")


def has_extreme_feature(
    train: DataFrame, features: Sequence[str], tail: float = 0.01
) -> Column:
    """Return true for rows with any feature outside its ``tail`` to ``1 - tail`` training quantile range."""
    return is_out_of_range(features, *quantiles(train, features, [tail, 1 - tail]))


def error_breakdown(
    df: DataFrame,
    label: ColumnOrName,
    score: ColumnOrName,
    is_extreme: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report false positives and negatives at threshold 0.5, errors on ``is_extreme`` rows and mean score per class."""
    scored_df = select_label_and_score(
        df.withColumn("extreme", as_column(is_extreme)), label, score, [*by, "extreme"]
    )
    return (
        scored_df.withColumn("wrong", predicted("score") != col("label"))
        .groupBy(as_columns(by))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(wrong AND label = 0) AS false_pos"),
            expr("count_if(wrong AND label = 1) AS false_neg"),
            expr("count_if(wrong AND extreme) AS extreme_errors"),
            expr(
                "coalesce(try_divide(count_if(wrong AND extreme), count_if(wrong)), 0) AS extreme_error_rate"
            ),
            expr("avg(if(label = 1, score, NULL)) AS mean_pos_score"),
            expr("avg(if(label = 0, score, NULL)) AS mean_neg_score"),
        )
    )


def accuracy_under_shift(
    df: DataFrame,
    label: ColumnOrName,
    margin: Column,
    weight_norm: float,
    distances: Sequence[float],
) -> DataFrame:
    """Compute a linear classifier's accuracy before and after an adversarial perturbation of each ``distance``.

    Every row is shifted toward the wrong class along the raw weight vector. This is the worst-case direction,
    in which the margin changes by ``weight_norm`` per unit distance.
    """
    metric_exprs = []
    for distance in distances:
        shifted_pred = (
            f"int(score + (1 - 2 * label) * {double_sql(distance * weight_norm)} >= 0)"
        )
        metric_exprs.append(
            f"struct({double_sql(distance)} AS distance, count(*) AS n, "
            f"avg(int(label = int(score >= 0))) AS accuracy_before, avg(int(label = {shifted_pred})) AS accuracy_after, "
            f"count_if(int(score >= 0) != {shifted_pred}) AS flipped)"
        )
    summary_df = select_label_and_score(df, label, margin).selectExpr(
        f"array({', '.join(metric_exprs)}) AS outcomes"
    )
    return summary_df.select(inline("outcomes"))
