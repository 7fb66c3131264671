"""Ad click prediction from visitor behaviour features."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, concat, expr, isnotnull

from tallywick.functions.numeric import all_finite
from tallywick.models.linear import Scaling
from tallywick.models.logistic import (
    compute_block_moments,
    fit_logistic_models,
    build_logistic_problem,
)
from tallywick.models.newton import RowWeights
from tallywick.models.tuning import (
    HELD_OUT,
    accuracies,
    best_position,
    in_fold,
    outside_fold,
)
from tallywick.operators.blocks import Blocks
from tallywick.operators.bounded import create_local_dataframe
from tallywick.operators.cleaning import Fences
from tallywick.operators.evaluation import (
    classification_report,
    confusion_matrix,
    predicted,
    binary_classification_metrics,
)
from tallywick.operators.quantiles import quantiles_of_subsets
from tallywick.operators.selection import anova_f
from tallywick.operators.splits import (
    SEED,
    TEST,
    TRAIN,
    folds,
    holdout,
    filter_split,
    random_order,
    with_holdout,
    with_split_assignments,
)
from tallywick.pipelines.classifiers import FittedClassifier
from tallywick.pipelines.steps import CapOutliers
from tallywick.plans.predictions import save_pipeline_model
from tallywick.plans.visits import BEHAVIOUR_FEATURES
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "anova_feature_ranking",
    "click_cross_validation",
    "click_model_training",
    "logistic_penalty_selection",
    "resampling_assignments",
]

# The resampling schemes and the number of splits in each.
SPLITS_PER_SCHEME = {
    "shuffle": 10,
    "stratified_shuffle": 10,
    "kfold": 10,
    "stratified_kfold": 5,
}
TEST_FRACTION = 0.2


def _read_labelled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits_df = read_table(spark, data_dir, "ad_visits").withColumnRenamed(
        "clicked_on_ad", "label"
    )
    return (
        visits_df.where(all_finite(BEHAVIOUR_FEATURES))
        .where("label IN (0, 1)")
        .select("row_no", "label", *BEHAVIOUR_FEATURES)
    )


def anova_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the visitor features by their univariate ANOVA F-statistic against the click label."""
    features = [*BEHAVIOUR_FEATURES, "male"]
    visits_df = read_table(spark, data_dir, "ad_visits").where(
        all_finite(features) & isnotnull("clicked_on_ad")
    )
    return anova_f(visits_df, features, "clicked_on_ad")


def click_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic click model on capped, standardised features and score every visit.

    Reports the coefficients, and metrics on the training set and a 20% holdout set.
    """
    output = JobOutput(spark, "click_model_training", output_dir)
    visits_df = with_holdout(
        _read_labelled_visits(spark, data_dir), ["row_no"], TEST_FRACTION
    )
    capping_model = CapOutliers(columns=BEHAVIOUR_FEATURES).fit(
        filter_split(visits_df, TRAIN)
    )
    visits_df = capping_model.transform(visits_df)
    with Blocks(
        filter_split(visits_df, TRAIN), BEHAVIOUR_FEATURES, y="label"
    ) as blocks:
        (model,) = fit_logistic_models(
            blocks,
            [build_logistic_problem(Scaling.standard(*compute_block_moments(blocks)))],
        )
    save_pipeline_model(
        output, capping_model, FittedClassifier(model, BEHAVIOUR_FEATURES)
    )
    scored_df = visits_df.select(
        "row_no",
        "label",
        "split",
        model.probability(BEHAVIOUR_FEATURES).alias("probability"),
    )
    scored_df = scored_df.withColumn("prediction", predicted("probability"))
    output.report(
        coefficients=model.coefficients(BEHAVIOUR_FEATURES),
        quality=binary_classification_metrics(
            scored_df, "label", "probability", ["split"]
        ).orderBy("split"),
        test_classes=classification_report(
            confusion_matrix(filter_split(scored_df, TEST), "label", "prediction"),
            [0, 1],
        ),
    )
    return scored_df


def with_resampling(
    df: DataFrame, key_col: str, label_col: str, seed: int = SEED
) -> DataFrame:
    """Add a column per resampling scheme: an ``int`` fold index for k-fold, or a '0'/'1' flag per holdout test set."""
    seeds = itertools.count(seed)
    specs_by_scheme = {}
    for scheme, num_splits in SPLITS_PER_SCHEME.items():
        stratified = scheme.startswith("stratified")
        if scheme.endswith("kfold"):
            specs_by_scheme[scheme] = [
                folds(random_order([key_col], next(seeds)), num_splits, stratified)
            ]
        else:
            specs_by_scheme[scheme] = [
                holdout([key_col], TEST_FRACTION, stratified, next(seeds))
                for _ in range(num_splits)
            ]
    assigned_df, assignments = with_split_assignments(
        df, [spec for specs in specs_by_scheme.values() for spec in specs], label_col
    )
    assignment_iter = iter(assignments)

    def encode_membership(scheme: str, scheme_assignments: Sequence[Column]) -> Column:
        return (
            scheme_assignments[0]
            if scheme.endswith("kfold")
            else concat(
                *[(1 - assignment).cast("string") for assignment in scheme_assignments]
            )
        )

    membership_cols = {
        scheme: encode_membership(scheme, [next(assignment_iter) for _ in specs])
        for scheme, specs in specs_by_scheme.items()
    }
    return assigned_df.withColumns(membership_cols).drop("_parts")


def resampling_assignments(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each labelled visit to cross-validation folds and repeated holdouts, with and without stratification."""
    visits_df = read_table(spark, data_dir, "ad_visits").selectExpr(
        "row_no", "clicked_on_ad AS label"
    )
    return with_resampling(
        visits_df.where("label IS NOT NULL"), "row_no", "label", seed
    ).selectExpr(
        "row_no",
        "label",
        "kfold AS fold",
        "stratified_kfold AS stratified_fold",
        "shuffle AS holdouts",
        "stratified_shuffle AS stratified_holdouts",
    )


def _build_test_set_bitmask(splits: Sequence[tuple[str, int]]) -> Column:
    """Build a bitmask whose bit ``i`` is set if a row from ``with_resampling`` is in the test set of split ``i``."""
    predicates = [
        (
            f"{scheme} = {i}"
            if scheme.endswith("kfold")
            else f"substr({scheme}, {i + 1}, 1) = '1'"
        )
        for scheme, i in splits
    ]
    return expr(
        " | ".join(
            f"if({predicate}, {1 << bit}L, 0L)"
            for bit, predicate in enumerate(predicates)
        )
    )


def _compute_training_fences(visits_df: DataFrame, num_splits: int) -> list[Fences]:
    """Compute the IQR outlier fences of each split's training set, sharing data passes across splits."""
    masked_df = visits_df.withColumn("trains", bitwise_not("tests"))
    quartiles = quantiles_of_subsets(
        masked_df, BEHAVIOUR_FEATURES, [0.25, 0.75], "trains", num_splits
    )
    return [
        Fences(BEHAVIOUR_FEATURES, *split_quartiles) for split_quartiles in quartiles
    ]


def _make_split_mask(split_index: int, is_test: bool) -> RowWeights:
    return lambda block: (block.tests >> split_index & 1) == is_test


def click_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the click model for overfitting: train and test accuracy in 35 splits from four resampling schemes.

    Each split caps outliers using fences from its own training set. All splits share the same passes over the data.
    Saves test set membership and reports the mean accuracies of each scheme.
    """
    output = JobOutput(spark, "click_cross_validation", output_dir)
    splits = [
        (scheme, split_no)
        for scheme, num_splits in SPLITS_PER_SCHEME.items()
        for split_no in range(num_splits)
    ]
    visits_df = checkpoint(
        with_resampling(_read_labelled_visits(spark, data_dir), "row_no", "label")
    )
    output.table("test_membership", visits_df.select("row_no", *SPLITS_PER_SCHEME))
    visits_df = visits_df.withColumn("tests", _build_test_set_bitmask(splits))

    fences_by_split = _compute_training_fences(visits_df, len(splits))
    with Blocks(visits_df, BEHAVIOUR_FEATURES, y="label", tests="tests") as blocks:
        centring = Scaling.centred(*compute_block_moments(blocks))
        problems = [
            build_logistic_problem(
                replace(centring, lower=fences.lower, upper=fences.upper),
                rows=_make_split_mask(i, False),
            )
            for i, fences in enumerate(fences_by_split)
        ]
        models = fit_logistic_models(blocks, problems)
        evaluations = [
            (model, _make_split_mask(i, is_test))
            for i, model in enumerate(models)
            for is_test in (False, True)
        ]
        row_counts, split_accuracies = (
            values.reshape(-1, 2) for values in accuracies(blocks, evaluations)
        )

    schemes = np.array([scheme for scheme, _ in splits])
    output.report(
        mean_accuracy={
            name: dict(
                zip((TRAIN, TEST), split_accuracies[schemes == name].mean(axis=0))
            )
            for name in SPLITS_PER_SCHEME
        }
    )
    return create_local_dataframe(
        spark,
        [
            (*split, counts.sum(), *counts, *accuracy, accuracy[0] - accuracy[1])
            for split, counts, accuracy in zip(splits, row_counts, split_accuracies)
        ],
        "scheme string, split_no int, n bigint, train_rows bigint, test_rows bigint, "
        "train_accuracy double, test_accuracy double, gap double",
    )


def logistic_penalty_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fold_count: int = 5,
) -> DataFrame:
    """Tune the click model's inverse regularisation strength ``c`` by unshuffled stratified k-fold cross-validation.

    Searches a grid of ten values. Reports the coefficients of the best model, refitted on all visits.
    """
    c_values = 10.0 ** (-4 + 8 * np.arange(10) / 9)
    visits_df = _read_labelled_visits(spark, data_dir)
    visits_df, (fold,) = with_split_assignments(
        visits_df, [folds(col("row_no"), fold_count, stratified=True)], "label"
    )
    train_masks = [
        outside_fold(fold_index) for fold_index in (*range(fold_count), HELD_OUT)
    ]
    with Blocks(visits_df, BEHAVIOUR_FEATURES, y="label", fold=fold) as blocks:
        scalings = map(Scaling.standard, compute_block_moments(blocks, *train_masks))
        problems = [
            build_logistic_problem(scaling, 1 / c, mask)
            for scaling, mask in zip(scalings, train_masks)
            for c in c_values
        ]
        models = fit_logistic_models(blocks, problems)
        cv_models = models[: -len(c_values)]
        refit_models = models[-len(c_values) :]
        _, fold_accuracies = accuracies(
            blocks,
            [(model, in_fold(i // len(c_values))) for i, model in enumerate(cv_models)],
        )
    mean_accuracies = fold_accuracies.reshape(fold_count, -1).mean(axis=0)
    best_index = best_position(mean_accuracies)
    if best_index is not None:
        output = JobOutput(spark, "logistic_penalty_selection", output_dir)
        save_pipeline_model(
            output, FittedClassifier(refit_models[best_index], BEHAVIOUR_FEATURES)
        )
        output.report(
            c=c_values[best_index],
            coefficients=refit_models[best_index].coefficients(BEHAVIOUR_FEATURES),
        )
    rows = [
        (step, c, mean_accuracy, step == best_index)
        for step, (c, mean_accuracy) in enumerate(zip(c_values, mean_accuracies))
    ]
    return create_local_dataframe(
        spark, rows, "step int, c double, mean_accuracy double, chosen boolean"
    )
