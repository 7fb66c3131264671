"""Driver segmentation and flag prediction based on daily distance and speeding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr

from tallywick.functions.columns import number_at
from tallywick.functions.numeric import all_finite
from tallywick.models.density import dbscan, fit_density_clusters
from tallywick.models.kmeans import KMeansResult, fit_kmeans, with_clusters
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.logistic import compute_block_moments
from tallywick.models.silhouette import mean_silhouette
from tallywick.models.svm import (
    NUM_LANDMARKS,
    Kernel,
    KernelFeatures,
    KernelModel,
    SvmSettings,
    sample_landmarks,
    fit_svm_models,
)
from tallywick.models.tuning import (
    HELD_OUT,
    accuracies,
    best_position,
    in_fold,
    outside_fold,
    search_results,
)
from tallywick.operators.blocks import Blocks, matrix_column
from tallywick.operators.bounded import create_local_dataframe
from tallywick.operators.evaluation import accuracy, predicted
from tallywick.operators.reshaping import stack_variants
from tallywick.operators.scaling import MinMaxScaler, StandardScaler
from tallywick.operators.splits import (
    TEST,
    TRAIN,
    filter_split,
    with_holdout,
    with_holdout_and_folds,
)
from tallywick.pipelines.classifiers import (
    FittedClassifier,
    SvmClassifier,
    SeparatingMargin,
)
from tallywick.plans.predictions import save_pipeline_model, predict_and_report
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "decision_region_grid",
    "density_parameter_search",
    "driver_choose_k",
    "driver_density_clusters",
    "driver_kmeans",
    "kernel_svm_comparison",
    "linear_svm",
    "svm_grid_search",
]

KEY = "driver_id"
DRIVING_FEATURES = ["mean_dist_day", "mean_over_speed_perc"]
RBF_KERNEL = Kernel("rbf", 0.5)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drivers").where(all_finite(DRIVING_FEATURES))


def _read_standardised_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        StandardScaler()
        .fit(_points(spark, data_dir), DRIVING_FEATURES)
        .transform(_points(spark, data_dir), DRIVING_FEATURES)
    )


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _points(spark, data_dir)
        .where("flagged IN (0, 1)")
        .withColumnRenamed("flagged", "label")
    )


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers with finite features and a 0/1 flag, with the flag as ``label`` and a stratified ``split``."""
    return with_holdout(_read_labelled_points(spark, data_dir), [KEY], label="label")


def radial_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            SvmClassifier(
                features=DRIVING_FEATURES,
                key=KEY,
                kernel=RBF_KERNEL.name,
                gamma=RBF_KERNEL.gamma,
            )
        ]
    )


def _save_classifier(
    output: JobOutput, model: LinearModel | KernelModel, name: str = "model"
) -> None:
    save_pipeline_model(
        output, FittedClassifier(SeparatingMargin(model), DRIVING_FEATURES), name=name
    )


def _fit_segmentations(
    spark: SparkSession, data_dir: str, k_values: Sequence[int]
) -> tuple[dict[int, KMeansResult], DataFrame]:
    """Return the k-means fits by ``k``, and one row per point and ``k`` with ``cluster`` and ``squared_distance``."""
    with Blocks(_points(spark, data_dir), DRIVING_FEATURES, key=KEY) as blocks:
        fits = fit_kmeans(blocks, k_values, tolerance=0.004)
    return dict(zip(k_values, fits)), with_clusters(
        _points(spark, data_dir), DRIVING_FEATURES, [fit.centres for fit in fits]
    )


def driver_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Group drivers into ``k`` clusters with k-means on raw features; report the inertia and silhouette score."""
    fits, clustered_df = _fit_segmentations(spark, data_dir, [k])
    JobOutput(spark, "driver_kmeans", output_dir).report(
        inertia=fits[k].inertia,
        silhouette=lambda: mean_silhouette(
            clustered_df, DRIVING_FEATURES, "cluster", ["k"]
        )
        .first()
        .silhouette,
    )
    centre_dist, centre_speed = (
        number_at(values, "cluster") for values in fits[k].centres.T
    )
    return clustered_df.select(
        KEY,
        "cluster",
        centre_dist.alias("centre_dist"),
        centre_speed.alias("centre_speed"),
        "squared_distance",
    )


def driver_choose_k(
    spark: SparkSession, data_dir: str, max_clusters: int = 10
) -> DataFrame:
    """Run k-means for each k from 1 to ``max_clusters`` and select the k with the best silhouette score."""
    fits, clustered_df = _fit_segmentations(spark, data_dir, range(1, max_clusters + 1))
    silhouette_by_k = dict(
        mean_silhouette(
            clustered_df.where("k > 1"), DRIVING_FEATURES, "cluster", ["k"]
        ).collect()
    )
    best_index = best_position(
        np.array([silhouette_by_k.get(k) for k in fits], dtype=float)
    )
    return create_local_dataframe(
        spark,
        [
            (
                k,
                cluster,
                *centre,
                int(fit.sizes[cluster]),
                fit.inertia,
                silhouette_by_k.get(k),
                i == best_index,
            )
            for i, (k, fit) in enumerate(fits.items())
            for cluster, centre in enumerate(fit.centres)
        ],
        "k int, cluster int, centre_dist double, centre_speed double, size bigint, inertia double, "
        "silhouette double, chosen boolean",
    )


def driver_density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 0.2, min_samples: int = 6
) -> DataFrame:
    """Cluster drivers with DBSCAN on standardised features, marking unassigned points as noise."""
    return dbscan(
        _read_standardised_points(spark, data_dir),
        DRIVING_FEATURES,
        KEY,
        radius,
        min_samples,
    )


def density_parameter_search(
    spark: SparkSession,
    data_dir: str,
    eps_tenths: Sequence[int] = range(1, 7),
    min_samples: Sequence[int] = range(1, 11),
) -> DataFrame:
    """Grid search the DBSCAN radius and ``min_samples``, and select the pair with the best silhouette score.

    The silhouette score treats all noise points as one additional cluster.
    """
    points_df = _read_standardised_points(spark, data_dir)
    clusterings = fit_density_clusters(
        points_df,
        DRIVING_FEATURES,
        KEY,
        [tenths / 10 for tenths in eps_tenths],
        min_samples,
    )
    group_cols = ["radius", "min_samples"]
    patches_df = checkpoint(clusterings.labelled_patches())
    counts_df = patches_df.groupBy(group_cols).agg(
        count_distinct("label"), expr("sum(if(label IS NULL, weight, 0))")
    )
    silhouette_df = mean_silhouette(
        patches_df, clusterings.axes, "label", group_cols, "weight", "spread"
    )
    metrics_by_params = {
        row[:2]: row[2:] for row in counts_df.join(silhouette_df, group_cols).collect()
    }
    results = [
        (tenths, count, *metrics_by_params.get((tenths / 10, count), (0, 0, None)))
        for tenths, count in product(eps_tenths, min_samples)
    ]
    best_index = best_position(np.array([row[-1] for row in results], dtype=float))
    return create_local_dataframe(
        spark,
        [(*row, i == best_index) for i, row in enumerate(results)],
        "eps_tenths int, min_samples int, clusters bigint, noise_points bigint, silhouette double, chosen boolean",
    )


def linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train a linear SVM to predict the flag, and score all labelled drivers."""
    output = JobOutput(spark, "linear_svm", output_dir)
    labelled_df = labelled_rows(spark, data_dir)
    with Blocks(
        filter_split(labelled_df, TRAIN), DRIVING_FEATURES, y="label"
    ) as blocks:
        (model,) = fit_svm_models(
            blocks, [SvmSettings(Scaling.standard(*compute_block_moments(blocks)), c)]
        )
    _save_classifier(output, model)
    scored_df = labelled_df.select(
        KEY, "label", "split", model.margin(DRIVING_FEATURES).alias("margin")
    )
    return predict_and_report(output, scored_df, "margin", above=0.0)


def _fit_kernel_models(
    train_df: DataFrame, kernels: Sequence[Kernel], landmark_count: int
) -> list[KernelModel]:
    landmarks = sample_landmarks(train_df, DRIVING_FEATURES, KEY, landmark_count)
    with Blocks(train_df, DRIVING_FEATURES, y="label") as blocks:
        scaling = Scaling.standard(*compute_block_moments(blocks))
        return fit_svm_models(
            blocks,
            [
                SvmSettings(KernelFeatures.around(kernel, scaling, landmarks))
                for kernel in kernels
            ],
        )


def kernel_svm_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landmark_count: int = NUM_LANDMARKS,
) -> DataFrame:
    """Predict the flag with polynomial, RBF and sigmoid kernel SVMs, and report the test accuracy of each.

    All training rows are used for fitting. A higher ``landmark_count`` improves the kernel approximation.
    """
    kernels = [Kernel("poly", 0.5), RBF_KERNEL, Kernel("sigmoid", 0.06)]
    output = JobOutput(spark, "kernel_svm_comparison", output_dir)
    labelled_df = labelled_rows(spark, data_dir)
    models = _fit_kernel_models(
        filter_split(labelled_df, TRAIN), kernels, landmark_count
    )
    for kernel, model in zip(kernels, models):
        _save_classifier(output, model, f"models/{kernel.name}")
    margins = {
        kernel.name: matrix_column(model.margins, DRIVING_FEATURES)
        for kernel, model in zip(kernels, models)
    }
    scored_df = stack_variants(
        labelled_df.withColumns(margins),
        {name: col(name) for name in margins},
        "kernel",
        "margin",
    )
    scored_df = scored_df.select("kernel", KEY, "label", "split", "margin")
    scored_df = scored_df.withColumn(
        "prediction", predicted("margin", 0.0, strict=True)
    )
    accuracy_df = accuracy(
        filter_split(scored_df, TEST), "label", "prediction", by=["kernel"]
    )
    output.report(test_accuracy=dict(accuracy_df.collect()))
    return scored_df


def svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gamma: float = 0.06,
    fold_count: int = 5,
    landmark_count: int = NUM_LANDMARKS,
) -> DataFrame:
    """Cross-validate four kernels and ten values of C, then refit the best model and evaluate it on the test set."""
    kernel_names = ["linear", "poly", "rbf", "sigmoid"]
    c_values = range(1, 11)
    candidates = [(name, c) for c, name in product(c_values, kernel_names)]
    labelled_df = with_holdout_and_folds(
        _read_labelled_points(spark, data_dir), [KEY], "label", fold_count
    )
    landmarks = sample_landmarks(
        filter_split(labelled_df, TRAIN), DRIVING_FEATURES, KEY, landmark_count
    )

    def fit_and_evaluate(
        runs: Sequence[tuple[str, int, int]],
    ) -> tuple[list[KernelModel], np.ndarray]:
        models = fit_svm_models(
            blocks,
            [
                SvmSettings(feature_maps[name], c, outside_fold(fold))
                for name, c, fold in runs
            ],
        )
        trials = [(model, in_fold(fold)) for model, (*_, fold) in zip(models, runs)]
        return models, accuracies(blocks, trials, strict=True)[1]

    def refit(best_index: int) -> float:
        (model,), test_accuracy = fit_and_evaluate(
            [(*candidates[best_index], HELD_OUT)]
        )
        _save_classifier(JobOutput(spark, "svm_grid_search", output_dir), model)
        return test_accuracy.item()

    with Blocks(labelled_df, DRIVING_FEATURES, y="label", fold="fold") as blocks:
        scaling = Scaling.standard(
            *compute_block_moments(blocks, outside_fold(HELD_OUT))
        )
        feature_maps = {
            name: KernelFeatures.around(Kernel(name, gamma), scaling, landmarks)
            for name in kernel_names
        }
        _, cv_scores = fit_and_evaluate(
            list(product(kernel_names, c_values, range(fold_count)))
        )
        # Reshape to one row per candidate (in tie-break order) and one column per fold.
        cv_scores = (
            cv_scores.reshape(len(kernel_names), len(c_values), -1)
            .transpose(1, 0, 2)
            .reshape(-1, fold_count)
        )
        results = search_results(candidates, cv_scores, refit)
    schema = "kernel string, c int, mean_accuracy double, chosen boolean, test_accuracy double"
    return create_local_dataframe(spark, results, schema)


def decision_region_grid(
    spark: SparkSession,
    data_dir: str,
    step: float = 0.02,
    landmark_count: int = NUM_LANDMARKS,
) -> DataFrame:
    """Compute RBF SVM predictions on a grid that extends one standard deviation beyond the data range."""
    labelled_df = _read_labelled_points(spark, data_dir)
    (model,) = _fit_kernel_models(labelled_df, [RBF_KERNEL], landmark_count)
    scaling = model.features.scaling
    minmax_scaler = MinMaxScaler().fit(labelled_df, DRIVING_FEATURES)
    lower = scaling.apply(np.array(minmax_scaler.min)) - 1
    upper = scaling.apply(np.array(minmax_scaler.max)) + 1
    nx, ny = (math.ceil(length / step) + 1 for length in upper - lower)
    grid_df = spark.range(nx * ny).selectExpr(
        f"int(id div {ny}) AS ix", f"int(id % {ny}) AS iy"
    )
    grid_df = grid_df.withColumns(
        {
            "x": col("ix") * step + float(lower[0]),
            "y": col("iy") * step + float(lower[1]),
        }
    )
    grid_df = grid_df.where((col("x") < float(upper[0])) & (col("y") < float(upper[1])))
    margin = matrix_column(
        lambda scaled: model.margins(scaled * scaling.scale + scaling.centre),
        ["x", "y"],
    )
    return grid_df.withColumn("prediction", predicted(margin, 0.0, strict=True))
