"""Logistic regression models of the logged outcomes, trained on stage 'train' and evaluated on stage 'prod'."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    ln,
    posexplode,
    struct,
)

from tallywick.functions.recode import map_values
from tallywick.models.descent import (
    GradientDescentSettings,
    EpochResult,
    fit_logistic_gd,
)
from tallywick.models.linear import (
    LinearModel,
    Scaling,
    cosine_similarity,
    get_top_weights,
)
from tallywick.models.logistic import (
    compute_block_moments,
    fit_logistic_models,
    fit_multinomial,
    fit_multinomial_models,
    build_logistic_problem,
)
from tallywick.models.newton import softplus_and_sigmoid
from tallywick.operators.blocks import Block, Blocks, matrix_column, aggregate_blocks
from tallywick.operators.bounded import create_local_dataframe
from tallywick.operators.drift import percentile_drift, count_range_violations
from tallywick.operators.evaluation import (
    RocCurve,
    classification_report,
    confusion_matrix,
    error_breakdown,
    is_out_of_range,
    overall_accuracy,
    predicted,
    roc_area,
    binary_classification_metrics,
)
from tallywick.operators.moments import Moments, compute_moments
from tallywick.operators.quantiles import quantiles
from tallywick.operators.reshaping import stack_variants
from tallywick.operators.scaling import safe_divisor
from tallywick.pipelines.classifiers import FittedClassifier
from tallywick.pipelines.steps import array_to_columns
from tallywick.plans.feature_log import (
    FEATURES,
    PROD,
    TRAIN,
    NUM_FEATURES,
    filter_by_stage,
    labelled_rows,
    read_valid_rows,
)
from tallywick.plans.predictions import save_pipeline_model
from tallywick.session import checkpoint, run_concurrently
from tallywick.sources.outputs import JobOutput

__all__ = [
    "descent_roc_history",
    "epoch_roc_areas",
    "logistic_descent_history",
    "logistic_feed_influence",
    "minibatch_logistic_model",
    "multiclass_logistic_model",
    "multiclass_scaler_study",
    "scaler_comparison",
]

# Feature clipping threshold, in standard deviations from the mean. Limits the influence of outliers.
FEATURE_CLIP = 8

_PERCENTILE_LEVELS = (0, 1, 5, 25, 50, 75, 95, 99, 100)


def _score_production_rows(
    df: DataFrame, models: Mapping[str, LinearModel], variant_col: str
) -> DataFrame:
    scores = {name: model.probability(FEATURES) for name, model in models.items()}
    return stack_variants(filter_by_stage(df, PROD), scores, variant_col, "score")


def _evaluate_scores(scored_df: DataFrame, variant_col: str) -> DataFrame:
    return binary_classification_metrics(
        scored_df, "y_true", "score", [variant_col]
    ).join(RocCurve(scored_df, "y_true", "score", [variant_col]).area(), variant_col)


def _run_batch_gradient_descent(train_df: DataFrame) -> list[EpochResult]:
    with Blocks(train_df, FEATURES, y="y_true") as blocks:
        scaling = Scaling.standard(*compute_block_moments(blocks)).clipped(
            -FEATURE_CLIP, FEATURE_CLIP
        )
        return fit_logistic_gd(
            blocks,
            scaling,
            GradientDescentSettings(
                rate=0.1, epochs=800, tolerance=1e-6, penalty=0.1, clip=10.0
            ),
        )


def _build_history_df(spark: SparkSession, history: Sequence[EpochResult]) -> DataFrame:
    rows = [
        (result.epoch, result.loss, result.accuracy, result.grad_norm)
        for result in history
    ]
    return create_local_dataframe(
        spark, rows, "epoch int, loss double, accuracy double, grad_norm double"
    )


def logistic_descent_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic model by full-batch gradient descent with feature and gradient clipping.

    Returns per-epoch metrics. Reports the final model's coefficients and training ROC AUC.
    """
    train_df = filter_by_stage(labelled_rows(spark, data_dir), TRAIN)
    history = _run_batch_gradient_descent(train_df)
    model = history[-1].model
    JobOutput(spark, "logistic_descent_history", output_dir).report(
        coefficients=model.coefficients(FEATURES),
        roc_auc=roc_area(train_df, "y_true", model.probability(FEATURES)),
    )
    return _build_history_df(spark, history)


def descent_roc_history(
    spark: SparkSession, data_dir: str, epochs: Sequence[int] = (0, 3, 10, 30, 100)
) -> DataFrame:
    """Compute ROC AUC per stage after the given ``epochs`` and the final epoch of full-batch gradient descent."""
    labelled_df = labelled_rows(spark, data_dir)
    history = _run_batch_gradient_descent(filter_by_stage(labelled_df, TRAIN))
    scaled_df = labelled_df.withColumns(history[-1].model.scaling.columns(FEATURES))
    margins = {
        result.epoch: replace(
            result.model, scaling=Scaling.identity(NUM_FEATURES)
        ).margin(FEATURES)
        for result in history
        if result.epoch in epochs or result is history[-1]
    }
    return RocCurve(
        stack_variants(scaled_df, margins, "epoch", "margin"),
        "y_true",
        "margin",
        ["epoch", "stage"],
    ).area()


def epoch_roc_areas(spark: SparkSession, data_dir: str, bins: int = 1_024) -> DataFrame:
    """Approximate the training ROC AUC after every epoch of full-batch gradient descent, in one extra pass.

    Scores are bucketed into ``bins`` equal-width bins, and pairs within a bin count as ties (weight 0.5). The exact
    AUC differs by at most ``max_error``.
    """
    train_df = filter_by_stage(labelled_rows(spark, data_dir), TRAIN)
    history = _run_batch_gradient_descent(train_df)
    scaling = history[-1].model.scaling
    epoch_params = [(result.model.weights, result.model.bias) for result in history]

    def compute_histograms(block: Block) -> np.ndarray:
        x = scaling.apply(block.x)
        epoch_scores = (
            softplus_and_sigmoid(x @ weights + bias)[1]
            for weights, bias in epoch_params
        )
        bin_indices = (
            np.minimum((scores * bins).astype(np.intp), bins - 1) + bins * block.y
            for scores in epoch_scores
        )
        return np.array(
            [np.bincount(indices, minlength=2 * bins) for indices in bin_indices],
            dtype=float,
        )

    negatives, positives = np.hsplit(
        aggregate_blocks(train_df, FEATURES, compute_histograms, y="y_true"), 2
    )
    num_pairs = negatives[0].sum() * positives[0].sum() or np.nan
    tie_correction = (positives * negatives).sum(axis=1) / num_pairs / 2
    aucs = (positives * negatives.cumsum(axis=1)).sum(
        axis=1
    ) / num_pairs - tie_correction
    return create_local_dataframe(
        spark,
        zip(range(len(history)), aucs, tie_correction),
        "epoch int, roc_auc double, max_error double",
    )


def minibatch_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Train a logistic model by mini-batch gradient descent and score the rows of both stages.

    Every epoch reshuffles the rows into ``batches`` mini-batches, regardless of table size.
    Reports per-epoch metrics, production metrics, and the cosine similarity of the weights to the exact optimum.
    """
    labelled_df = labelled_rows(spark, data_dir).where(col("stage").isin(TRAIN, PROD))
    with Blocks(
        filter_by_stage(labelled_df, TRAIN), FEATURES, key="row_id", y="y_true"
    ) as blocks:
        scaling = Scaling.standard(*compute_block_moments(blocks))
        settings = GradientDescentSettings(
            rate=0.1, epochs=1_000, tolerance=1e-5, penalty=1.0
        )
        history = fit_logistic_gd(blocks, scaling, settings, batches)
        model = history[-1].model
        (optimum,) = fit_logistic_models(
            blocks, [build_logistic_problem(scaling, settings.penalty)], [model]
        )
    scored_df = labelled_df.select(
        "row_id", "stage", "y_true", model.probability(FEATURES).alias("probability")
    )
    scored_df = scored_df.withColumn("prediction", predicted("probability"))
    output = JobOutput(spark, "minibatch_logistic_model", output_dir)
    save_pipeline_model(
        output,
        array_to_columns("features", FEATURES),
        FittedClassifier(model, FEATURES),
    )
    output.report(
        epochs=_build_history_df(spark, history),
        prod_accuracy=lambda: overall_accuracy(
            filter_by_stage(scored_df, PROD), "y_true", "prediction"
        ),
        prod_roc_auc=lambda: roc_area(
            filter_by_stage(scored_df, PROD), "y_true", "probability"
        ),
        cosine_to_optimum=cosine_similarity(model.weights, optimum.weights),
    )
    return scored_df


def logistic_feed_influence(
    spark: SparkSession, data_dir: str, suspect_feed: str = "manual_upload"
) -> DataFrame:
    """Measure a suspect feed's impact on a classifier, and how well regularisation and feature clipping mitigate it.

    'clean' is trained without the feed, 'exposed' with it and no mitigation, and 'defended' with it and both mitigations.
    """
    labelled_df = labelled_rows(spark, data_dir)
    with Blocks(
        filter_by_stage(labelled_df, TRAIN),
        FEATURES,
        y="y_true",
        trusted=col("feed") != suspect_feed,
    ) as blocks:
        trusted_moments, suspect_moments = compute_block_moments(
            blocks, lambda block: block.trusted, lambda block: ~block.trusted
        )
        scaling = Scaling.standard(trusted_moments + suspect_moments)
        problems = {
            "clean": build_logistic_problem(
                Scaling.standard(trusted_moments), 1.0, lambda block: block.trusted
            ),
            "exposed": build_logistic_problem(scaling, 0.0),
            "defended": build_logistic_problem(
                scaling.clipped(-FEATURE_CLIP, FEATURE_CLIP), 0.1
            ),
        }
        models = dict(
            zip(problems, fit_logistic_models(blocks, list(problems.values())))
        )
    train_counts = (trusted_moments.count, blocks.rows, blocks.rows)
    train_counts_df = create_local_dataframe(
        spark, zip(models, train_counts), "model string, train_rows bigint"
    )
    metrics_df = _evaluate_scores(
        _score_production_rows(labelled_df, models, "model"), "model"
    )
    return train_counts_df.join(
        metrics_df.select("model", "accuracy", "roc_auc", "log_loss", "brier"),
        "model",
        "left",
    )


def _compute_percentiles(train_df: DataFrame) -> dict[int, np.ndarray]:
    return dict(
        zip(
            _PERCENTILE_LEVELS,
            quantiles(
                train_df, FEATURES, [level / 100 for level in _PERCENTILE_LEVELS]
            ),
        )
    )


def _build_scalers(
    train_moments: Moments, percentiles: Mapping[int, np.ndarray]
) -> dict[str, Scaling]:
    return {
        "none": Scaling.identity(NUM_FEATURES),
        "standard": Scaling.standard(train_moments),
        "robust": Scaling(
            percentiles[50], safe_divisor(percentiles[75] - percentiles[25])
        ),
        "minmax": Scaling(
            percentiles[0], safe_divisor(percentiles[100] - percentiles[0])
        ).clipped(0, 1),
    }


def _get_training_scalers(
    scalers: Mapping[str, Scaling], train_moments: Moments
) -> list[Scaling]:
    """Return the scalers with 'none' replaced by centring for numerical stability; weights and predictions are unaffected."""
    return list({**scalers, "none": Scaling.centred(train_moments)}.values())


def _summarise_scaler_effects(
    prod_df: DataFrame,
    scalers: Mapping[str, Scaling],
    train_moments: Moments,
    percentiles: Mapping[int, np.ndarray],
) -> DataFrame:
    """Return, per scaler, the mean and standard deviation of all scaled training values, percentile drift and clip count."""
    drift_levels = (5, 50, 95)
    # Percentiles commute with scaling, but clipping can change the interpolation between two adjacent values.
    minmax_cols = scalers["minmax"].columns(FEATURES, prefix="unit_")
    all_quantiles = quantiles(
        prod_df.withColumns(minmax_cols),
        [*FEATURES, *minmax_cols],
        [level / 100 for level in drift_levels],
    )
    train_quantiles, (prod_quantiles, clipped_prod_quantiles) = np.array(
        [percentiles[level] for level in drift_levels]
    ), np.hsplit(all_quantiles, 2)
    violations_df = count_range_violations(
        prod_df, FEATURES, percentiles[0], percentiles[100]
    )
    out_of_range_count = violations_df.agg(expr("sum(below + above)")).first()[0]

    effects = []
    for name, scaler in scalers.items():
        means = (train_moments.mean - scaler.centre) / scaler.scale
        std = np.sqrt(
            (np.diag(train_moments.covariance) / scaler.scale**2).mean() + means.var()
        )
        is_clipped = scaler.lower is not None
        drift = percentile_drift(
            scaler.apply(train_quantiles),
            clipped_prod_quantiles if is_clipped else scaler.apply(prod_quantiles),
        )
        effects.append(
            (
                name,
                round(means.mean(), 6) + 0.0,
                std,
                drift,
                out_of_range_count if is_clipped else None,
            )
        )
    schema = "scaler string, train_mean double, train_std double, percentile_drift double, clip_count bigint"
    return create_local_dataframe(prod_df.sparkSession, effects, schema)


def scaler_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic models trained with no scaling and with standard, robust and clipped min-max scaling.

    Returns each model's production metrics and scaled feature statistics. Reports each model's confusion
    matrix, its largest weights and the fraction of its errors on rows with extreme feature values.
    """
    labelled_df = labelled_rows(spark, data_dir)
    train_df = filter_by_stage(labelled_df, TRAIN)
    percentiles = _compute_percentiles(train_df)
    with Blocks(train_df, FEATURES, y="y_true") as blocks:
        (train_moments,) = compute_block_moments(blocks)
        scalers = _build_scalers(train_moments, percentiles)
        problems = [
            build_logistic_problem(scaler)
            for scaler in _get_training_scalers(scalers, train_moments)
        ]
        models = dict(zip(scalers, fit_logistic_models(blocks, problems)))

    flagged_df = labelled_df.withColumn(
        "extreme", is_out_of_range(FEATURES, percentiles[1], percentiles[99])
    )
    scored_df = checkpoint(
        _score_production_rows(flagged_df, models, "scaler").select(
            "scaler", "y_true", "score", "extreme"
        )
    )
    metrics_df, effects_df, error_rows = run_concurrently(
        spark,
        lambda: checkpoint(_evaluate_scores(scored_df, "scaler")),
        lambda: _summarise_scaler_effects(
            filter_by_stage(labelled_df, PROD), scalers, train_moments, percentiles
        ),
        error_breakdown(scored_df, "y_true", "score", "extreme", ["scaler"]).collect,
    )
    JobOutput(spark, "scaler_comparison", output_dir).report(
        confusion=metrics_df.select("scaler", "tn", "fp", "fn", "tp"),
        largest_weights={
            name: get_top_weights(FEATURES, model.weights)
            for name, model in models.items()
        },
        extreme_error_rate={row.scaler: row.extreme_error_rate for row in error_rows},
    )
    coef_norm = map_values(
        "scaler",
        {name: float(np.linalg.norm(model.weights)) for name, model in models.items()},
    )
    return effects_df.join(metrics_df, "scaler", "left").select(
        "scaler",
        "accuracy",
        "roc_auc",
        "log_loss",
        coef_norm.alias("coef_norm"),
        *effects_df.columns[1:],
    )


def multiclass_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a multinomial model of ``y_class`` and predict class probabilities for every production row.

    Reports metrics on the labelled production rows, and the features with the largest mean absolute weight.
    """
    valid_df = read_valid_rows(spark, data_dir)
    train_df = filter_by_stage(valid_df, TRAIN).where("y_class IS NOT NULL")
    model = fit_multinomial(
        train_df,
        FEATURES,
        "y_class",
        Scaling.standard(compute_moments(train_df, FEATURES)),
        NUM_FEATURES,
    )
    probabilities = matrix_column(model.probabilities, FEATURES, vector=True).alias(
        "chances"
    )
    scored_df = checkpoint(
        filter_by_stage(valid_df, PROD).select("row_id", "y_class", probabilities)
    )

    labelled_df = scored_df.where("y_class IS NOT NULL")
    confusion_df = checkpoint(
        confusion_matrix(labelled_df, "y_class", model.likeliest("chances"))
    )
    true_class_probability = model.probability_of("chances", "y_class")
    macro_metrics = (
        classification_report(confusion_df, model.classes.tolist())
        .where("item = 'macro'")
        .first()
    )
    output = JobOutput(spark, "multiclass_logistic_model", output_dir)
    save_pipeline_model(
        output,
        array_to_columns("features", FEATURES),
        FittedClassifier(model, FEATURES),
    )
    output.report(
        prod_accuracy=macro_metrics.accuracy,
        prod_macro_f1=macro_metrics.f1,
        prod_log_loss=lambda: labelled_df.agg(
            avg(-ln(greatest(true_class_probability, lit(1e-15))))
        ).first()[0],
        prod_confusion=confusion_df.orderBy("label", "prediction"),
        largest_mean_weights=get_top_weights(
            FEATURES, np.abs(model.weights).mean(axis=0)
        ),
    )
    exploded_df = scored_df.select(
        "row_id", posexplode("chances").alias("position", "probability")
    )
    return exploded_df.select(
        "row_id", model.class_at(col("position")).alias("class_id"), "probability"
    )


def multiclass_scaler_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the four scalers of ``scaler_comparison`` on a multinomial model of ``y_class``, with error analysis.

    Returns each model's production metrics and the fraction of its errors on rows with extreme feature values.
    Reports each model's confusion matrix, error count, largest weights and scaled feature statistics.
    """
    labelled_df = read_valid_rows(spark, data_dir).where("y_class IS NOT NULL")
    train_df = filter_by_stage(labelled_df, TRAIN)
    prod_df = filter_by_stage(labelled_df, PROD)
    percentiles, train_moments = run_concurrently(
        spark,
        lambda: _compute_percentiles(train_df),
        lambda: compute_moments(train_df, FEATURES),
    )
    scalers = _build_scalers(train_moments, percentiles)
    models = dict(
        zip(
            scalers,
            fit_multinomial_models(
                train_df,
                FEATURES,
                "y_class",
                _get_training_scalers(scalers, train_moments),
                NUM_FEATURES,
            ),
        )
    )

    probabilities = {
        name: matrix_column(model.probabilities, FEATURES, vector=True)
        for name, model in models.items()
    }
    predictions = {
        name: struct(
            model.likeliest(name).alias("prediction"),
            model.probability_of(name, "y_class").alias("chance"),
        )
        for name, model in models.items()
    }
    scored_df = prod_df.withColumns(
        {
            **probabilities,
            "extreme": is_out_of_range(FEATURES, percentiles[1], percentiles[99]),
        }
    )
    confusion_df = checkpoint(
        stack_variants(scored_df, predictions, "scaler", "verdict")
        .groupBy("scaler", col("y_class").alias("label"), "verdict.prediction")
        .agg(
            count("*").alias("count"),
            count_if("extreme").alias("extreme"),
            F.sum("verdict.chance").alias("chance"),
            expr("sum(-ln(greatest(verdict.chance, 1e-15))) AS loss"),
        )
    )
    metrics_df = confusion_df.groupBy("scaler").agg(
        expr("sum(count) AS n"),
        expr("sum(if(label = prediction, 0, count)) AS errors"),
        expr("sum(if(label = prediction, 0, extreme)) AS extreme_errors"),
        expr("sum(loss) / sum(count) AS log_loss"),
        expr("sum(chance) / sum(count) AS mean_true_probability"),
    )
    # Count each confusion matrix cell under both its label and its prediction, giving F1 = 2TP / (2TP + FP + FN).
    by_class = confusion_df.withColumn(
        "class", explode(array("label", "prediction"))
    ).groupBy("scaler", "class")
    f1_df = by_class.agg(
        expr("sum(if(label = prediction, count, 0)) / sum(count) AS f1")
    )
    mean_weights = {
        name: np.abs(model.weights).mean(axis=0) for name, model in models.items()
    }
    JobOutput(spark, "multiclass_scaler_study", output_dir).report(
        confusion=confusion_df.select("scaler", "label", "prediction", "count").orderBy(
            "scaler", "label", "prediction"
        ),
        errors=lambda: dict(metrics_df.select("scaler", "errors").collect()),
        largest_mean_weights={
            name: get_top_weights(FEATURES, weights)
            for name, weights in mean_weights.items()
        },
        scalers=lambda: _summarise_scaler_effects(
            prod_df, scalers, train_moments, percentiles
        ).collect(),
    )
    coef_norms = [
        (name, np.linalg.norm(model.weights)) for name, model in models.items()
    ]
    return (
        create_local_dataframe(spark, coef_norms, "scaler string, coef_norm double")
        .join(metrics_df, "scaler", "left")
        .join(
            f1_df.groupBy("scaler").agg(avg("f1").alias("macro_f1")), "scaler", "left"
        )
        .selectExpr(
            "scaler",
            "coalesce(n, 0) AS n",
            "(n - errors) / n AS accuracy",
            "macro_f1",
            "log_loss",
            "coef_norm",
            "mean_true_probability",
            "extreme_errors / greatest(errors, 1) AS extreme_error_rate",
        )
    )
