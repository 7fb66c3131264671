"""Compare the logistic and multinomial regression jobs with NumPy reference fits on the same data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tallywick.plans import claims, classifiers, clicks, embeddings, score_quality
from tallywick.plans.visits import BEHAVIOUR_FEATURES
from tallywick.sources.csv import read_csv
from tallywick.sources.versions import VersionedFolder
from tests import brute_force as slow
from tests.tables import frame, load, report


def predict(model, x):
    return slow.sigmoid(slow.add_intercept_column(x) @ model)


def quality(y, p):
    return [np.mean((p >= 0.5) == y), slow.roc_auc(y, p), slow.log_loss(y, p)]


@pytest.fixture(scope="module")
def visits(data_dir):
    pdf = slow.filter_finite_rows(
        load(data_dir, "ad_visits"), BEHAVIOUR_FEATURES
    ).sort_values("row_no")
    pdf = pdf[pdf.clicked_on_ad.isin([0, 1])]
    return pdf[BEHAVIOUR_FEATURES].to_numpy(float), pdf.clicked_on_ad.to_numpy(int)


@pytest.fixture(scope="module")
def stages(data_dir):
    log, x = slow.feature_log(data_dir, labelled=True)
    train = (log.stage == "train").to_numpy()
    prod = (log.stage == "prod").to_numpy()
    y = log.y_true.to_numpy(int)
    return x[train], y[train], x[prod], y[prod]


def test_click_model(spark, data_dir, visits, tmp_path):
    x, y = visits
    result = frame(clicks.click_model_training(spark, data_dir, tmp_path), "row_no")
    train = slow.assert_holdout(result.split)
    x = slow.capped(x, x[train])
    x = slow.standardise(x, x[train])
    assert_allclose(
        result.probability, predict(slow.logistic(x[train], y[train]), x), atol=1e-8
    )
    assert (result.prediction == (result.probability >= 0.5)).all() and (
        result.label == y
    ).all()
    accuracy_by_split = {
        row["split"]: row["accuracy"] for row in report(tmp_path)["quality"]
    }
    assert accuracy_by_split == pytest.approx(
        (result.prediction == y).groupby(result.split).mean().to_dict()
    )


def test_cross_validation_matches_separate_fits_on_saved_splits(
    spark, data_dir, visits, tmp_path
):
    x, y = visits
    result = frame(
        clicks.click_cross_validation(spark, data_dir, tmp_path), "scheme", "split_no"
    )
    membership = frame(
        VersionedFolder(spark, f"{tmp_path}/test_membership").read(), "row_no"
    )
    assert result.groupby("scheme").size().to_dict() == clicks.SPLITS_PER_SCHEME
    for row in result.itertuples():
        column = membership[row.scheme]
        test = (
            column == row.split_no
            if "kfold" in row.scheme
            else column.str[row.split_no] == "1"
        ).to_numpy()
        features = slow.capped(x, x[~test]) - x.mean(axis=0)
        correct = (
            predict(slow.logistic(features[~test], y[~test]), features) >= 0.5
        ) == y
        assert (row.n, row.train_rows, row.test_rows) == (
            len(y),
            (~test).sum(),
            test.sum(),
        )
        assert_allclose(
            [row.train_accuracy, row.test_accuracy],
            [correct[~test].mean(), correct[test].mean()],
        )
    assert_allclose(result.gap, result.train_accuracy - result.test_accuracy)


def test_resampling_has_exact_sizes_and_independent_splits(spark, data_dir):
    result = frame(clicks.resampling_assignments(spark, data_dir), "row_no")
    assert len(result) == load(data_dir, "ad_visits").clicked_on_ad.count()
    assert np.ptp(np.bincount(result.fold, minlength=10)) <= 1
    unstratified, stratified = (
        np.array(list(map(list, result[c]))) == "1"
        for c in ("holdouts", "stratified_holdouts")
    )
    assert unstratified.sum(axis=0).tolist() == [math.ceil(len(result) / 5)] * 10
    for _, stratum in result.groupby("label"):
        assert np.ptp(np.bincount(stratum.stratified_fold, minlength=5)) <= 1
        assert (
            stratified[stratum.index].sum(axis=0).tolist()
            == [math.ceil(len(stratum) / 5)] * 10
        )
    assignments = np.column_stack(
        [unstratified, stratified, result.fold, result.stratified_fold, result.row_no]
    )
    assert (
        np.abs(np.corrcoef(assignments.T) - np.eye(23)).max() < 5 / len(result) ** 0.5
    )


def test_penalty_selection(spark, data_dir, visits, tmp_path):
    x, y = visits
    fold = np.zeros(len(y), int)
    for label in (0, 1):
        for fold_id, indices in enumerate(
            np.array_split(np.flatnonzero(y == label), 5)
        ):
            fold[indices] = fold_id
    result = frame(clicks.logistic_penalty_selection(spark, data_dir, tmp_path), "step")
    assert_allclose(result.c, np.logspace(-4, 4, 10))
    for row in result.itertuples():
        scores = []
        for test in (fold == fold_id for fold_id in range(5)):
            z = slow.standardise(x, x[~test])
            scores.append(
                np.mean(
                    (
                        predict(slow.logistic(z[~test], y[~test], 1 / row.c), z[test])
                        >= 0.5
                    )
                    == y[test]
                )
            )
        assert row.mean_accuracy == pytest.approx(np.mean(scores), rel=1e-12)
    assert result.index[result.chosen].tolist() == [result.mean_accuracy.idxmax()]
    refit = report(tmp_path)
    assert_allclose(
        list(refit["coefficients"].values()),
        slow.logistic(slow.standardise(x, x), y, 1 / refit["c"]),
        atol=1e-8,
    )


def test_saved_claim_model_reproduces_training_scores(spark, data_dir, tmp_path):
    pdf = (
        slow.filter_finite_rows(load(data_dir, "claimants"), ["loss"])
        .query("attorney in (0, 1)")
        .drop(columns="casenum")
    )
    pdf = pdf.where(np.isfinite)
    pdf = pdf.fillna(
        {
            **{
                name: slow.most_frequent_value(pdf[name])
                for name in claims.FLAG_COLUMNS
            },
            "clmage": pdf.clmage.median(),
        }
    )
    pdf = pdf.drop_duplicates().sort_values(list(pdf.columns))
    scored_df = claims.claim_model_training(spark, data_dir, tmp_path)
    result = frame(scored_df, *pdf.columns)
    assert_allclose(result[pdf.columns], pdf)
    train = slow.assert_holdout(result.split, 0.15)
    continuous = pdf[claims.CONTINUOUS_COLUMNS].to_numpy()
    continuous = slow.capped(continuous, continuous[train])
    x = np.column_stack(
        [pdf[claims.FLAG_COLUMNS], slow.standardise(continuous, continuous[train])]
    )
    assert_allclose(
        result.probability,
        predict(slow.logistic(x[train], pdf.attorney.to_numpy()[train]), x),
        atol=1e-8,
    )

    decoded_df = scored_df.selectExpr(
        "* EXCEPT (clmsex, probability)", "if(clmsex = 1, 'Male', 'Female') AS clmsex"
    )
    rescored = frame(
        claims.score_claims(decoded_df, f"{tmp_path}/claim_model"), *pdf.columns
    )
    assert_allclose(rescored.probability, result.probability, rtol=1e-14)


def test_claim_batch_scoring(spark, data_dir):
    pdf = load(data_dir, "claimants").where(np.isfinite)
    train = pdf.dropna().query("attorney in (0, 1)")
    result = frame(
        claims.claim_batch_scoring(spark, data_dir), "casenum", *claims.FEATURE_COLUMNS
    )
    assert len(result) == len(pdf.drop(columns="attorney").drop_duplicates())

    def build_features(batch):
        return np.column_stack(
            [
                batch[claims.FLAG_COLUMNS],
                slow.standardise(
                    batch[claims.CONTINUOUS_COLUMNS],
                    train[claims.CONTINUOUS_COLUMNS].to_numpy(),
                ),
            ]
        )

    expected = predict(
        slow.logistic(build_features(train), train.attorney.to_numpy()),
        build_features(result),
    )
    assert_allclose(result.probability, expected, atol=1e-9)
    assert result.eligible.tolist() == [
        None if math.isnan(p) else p >= 0.5 for p in expected
    ]


def test_gradient_descent_history_matches_reference(spark, data_dir, stages, tmp_path):
    x, y, *_ = stages
    z = np.clip(slow.standardise(x, x), -8, 8)
    model = np.zeros(9)
    history = []
    aucs = []
    while len(history) < 800 and not (
        len(history) > 1 and abs(history[-1][0] - history[-2][0]) < 1e-6
    ):
        gradient = (
            slow.add_intercept_column(z).T @ (predict(model, z) - y)
            + 0.1 * np.append(model[:-1], 0)
        ) / len(y)
        model -= 0.1 * gradient
        p = predict(model, z)
        loss = slow.log_loss(y, p) + 0.1 * model[:-1] @ model[:-1] / (2 * len(y))
        history.append([loss, np.mean((p >= 0.5) == y), np.linalg.norm(gradient[:-1])])
        aucs.append(slow.roc_auc(y, p))
    result = frame(
        classifiers.logistic_descent_history(spark, data_dir, tmp_path), "epoch"
    )
    assert_allclose(result[["loss", "accuracy", "grad_norm"]], history, rtol=1e-9)
    assert report(tmp_path)["roc_auc"] == pytest.approx(aucs[-1])
    roc_history = frame(
        classifiers.descent_roc_history(spark, data_dir, [0, 7]).where(
            "stage = 'train'"
        ),
        "epoch",
    )
    assert_allclose(roc_history.roc_auc, [aucs[0], aucs[7], aucs[-1]])


def test_minibatch_gradient_descent_reaches_near_optimal_loss(
    spark, data_dir, stages, tmp_path
):
    x, y, prod_x, _ = stages
    result = frame(
        classifiers.minibatch_logistic_model(spark, data_dir, tmp_path), "row_id"
    )
    z = slow.standardise(x, x)
    p = result.probability[result.stage == "train"].to_numpy()
    model = np.linalg.lstsq(
        slow.add_intercept_column(z), np.log(p / (1 - p)), rcond=None
    )[0]

    def compute_loss(coefs):
        return slow.log_loss(y, predict(coefs, z)) + coefs[:-1] @ coefs[:-1] / (
            2 * len(y)
        )

    assert compute_loss(model) <= 1.005 * compute_loss(slow.logistic(z, y))
    assert_allclose(
        result.probability[result.stage == "prod"],
        predict(model, slow.standardise(prod_x, x)),
        atol=1e-7,
    )
    assert report(tmp_path)["epochs"][-1]["loss"] == pytest.approx(compute_loss(model))


def test_feed_influence(spark, data_dir, stages):
    x, y, prod_x, prod_y = stages
    log, _ = slow.feature_log(data_dir, labelled=True)
    trusted = (log.feed[log.stage == "train"] != "manual_upload").to_numpy()
    result = frame(
        classifiers.logistic_feed_influence(spark, data_dir), "model"
    ).set_index("model")
    all_rows = np.ones(len(y), bool)
    for name, mask, penalty, clip_limit in (
        ("clean", trusted, 1, np.inf),
        ("exposed", all_rows, 0, np.inf),
        ("defended", all_rows, 0.1, 8),
    ):
        z, prod_z = (
            np.clip(slow.standardise(data, x[mask]), -clip_limit, clip_limit)
            for data in (x[mask], prod_x)
        )
        p = predict(slow.logistic(z, y[mask], penalty), prod_z)
        assert_allclose(
            result.loc[name],
            [mask.sum(), *quality(prod_y, p), np.mean((p - prod_y) ** 2)],
            rtol=1e-8,
        )


def test_scaler_comparison(spark, data_dir, stages, tmp_path):
    x, y, prod_x, prod_y = stages
    q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    scalers = {
        "none": lambda data: data,
        "standard": lambda data: slow.standardise(data, x),
        "robust": lambda data: (data - median) / slow.divisor(q3 - q1),
        "minmax": lambda data: np.clip(
            (data - x.min(axis=0)) / slow.divisor(np.ptp(x, axis=0)), 0, 1
        ),
    }
    result = frame(
        classifiers.scaler_comparison(spark, data_dir, tmp_path), "scaler"
    ).set_index("scaler")
    for name, scale in scalers.items():
        z, prod_z = scale(x), scale(prod_x)
        model = slow.logistic(z, y)
        drift = np.abs(
            np.percentile(z, [5, 50, 95], axis=0)
            - np.percentile(prod_z, [5, 50, 95], axis=0)
        ).mean()
        clipped = (
            ((prod_x < x.min(axis=0)) | (prod_x > x.max(axis=0))).sum()
            if name == "minmax"
            else np.nan
        )
        diagnostics = [
            np.linalg.norm(model[:-1]),
            round(z.mean(), 6),
            z.std(),
            drift,
            clipped,
        ]
        assert_allclose(
            result.loc[name],
            [*quality(prod_y, predict(model, prod_z)), *diagnostics],
            rtol=1e-8,
        )
    assert set(report(tmp_path)["extreme_error_rate"]) == set(scalers)


def test_threshold_study(spark, data_dir, tmp_path):
    log, x = slow.feature_log(data_dir, labelled=True)
    result = frame(score_quality.threshold_study(spark, data_dir, tmp_path), "row_id")
    for _, stratum in result.groupby("y_true"):
        for split, fraction in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
            assert abs((stratum.split == split).sum() - fraction * len(stratum)) < 1
    train = (result.split == "train").to_numpy()
    assert_allclose(
        result.score,
        predict(slow.logistic(x[train], log.y_true.to_numpy()[train]), x),
        atol=1e-8,
    )

    validation = result[result.split == "validation"]
    y_pred = validation.score.to_numpy() >= np.arange(501)[:, None] / 500
    y_true = validation.y_true.to_numpy() == 1
    tp = (y_pred & y_true).sum(axis=1)
    fp = (y_pred & ~y_true).sum(axis=1)
    fn = (~y_pred & y_true).sum(axis=1)
    precision = np.where(tp / (tp + fn) >= 0.95, tp / np.maximum(tp + fp, 1), -1)
    best_indices = [
        precision.argmax(),
        (fp + 10 * fn).argmin(),
        (2 * tp / (2 * tp + fp + fn)).argmax(),
    ]
    thresholds = result[
        ["recall_threshold", "cost_threshold", "f1_threshold"]
    ].drop_duplicates()
    assert thresholds.to_numpy().tolist() == [[index / 500 for index in best_indices]]
    assert (
        read_csv(spark, f"{tmp_path}/test_scores").count()
        == (result.split == "test").sum()
    )


def test_multiclass_probabilities(spark, data_dir, tmp_path):
    log, x = slow.feature_log(data_dir)
    train = ((log.stage == "train") & log.y_class.notna()).to_numpy()
    prod = (log.stage == "prod").to_numpy()
    z = slow.standardise(x, x[train])
    classes, model = slow.multinomial(z[train], log.y_class.to_numpy()[train])
    expected = slow.softmax(slow.add_intercept_column(z[prod]) @ model)
    result = frame(
        classifiers.multiclass_logistic_model(spark, data_dir, tmp_path),
        "row_id",
        "class_id",
    )
    assert result.class_id.tolist() == classes.tolist() * prod.sum()
    assert_allclose(result.probability, expected.ravel(), atol=1e-9)
    y_true = log.y_class[prod]
    assert report(tmp_path)["prod_accuracy"] == pytest.approx(
        (classes[expected.argmax(axis=1)] == y_true)[y_true.notna()].mean()
    )


def test_multiclass_scaler_study(spark, data_dir, tmp_path):
    log, x = slow.feature_log(data_dir)
    train, prod = (
        ((log.stage == stage) & log.y_class.notna()).to_numpy()
        for stage in ("train", "prod")
    )
    x_min, p01, q1, median, q3, p99, x_max = np.percentile(
        x[train], [0, 1, 25, 50, 75, 99, 100], axis=0
    )
    scaled = {
        "none": x - x[train].mean(axis=0),
        "standard": slow.standardise(x, x[train]),
        "robust": (x - median) / slow.divisor(q3 - q1),
        "minmax": np.clip((x - x_min) / slow.divisor(x_max - x_min), 0, 1),
    }
    result = frame(
        classifiers.multiclass_scaler_study(spark, data_dir, tmp_path), "scaler"
    ).set_index("scaler")
    y_true = log.y_class.to_numpy()[prod]
    is_extreme = ((x < p01) | (x > p99)).any(axis=1)[prod]
    for name, z in scaled.items():
        classes, model = slow.multinomial(z[train], log.y_class.to_numpy()[train])
        probs = slow.softmax(slow.add_intercept_column(z[prod]) @ model)
        y_pred, true_class_probs = (
            classes[probs.argmax(axis=1)],
            probs[y_true[:, None] == classes],
        )
        errors = y_pred != y_true
        f1 = np.mean(
            [
                2
                * (~errors & (y_true == k)).sum()
                / ((y_true == k).sum() + (y_pred == k).sum())
                for k in classes
            ]
        )
        loss = -np.log(np.maximum(true_class_probs, 1e-15)).mean()
        metrics = [
            1 - errors.mean(),
            f1,
            loss,
            np.linalg.norm(model[:-1]),
            true_class_probs.mean(),
        ]
        assert_allclose(
            result.loc[name],
            [prod.sum(), *metrics, is_extreme[errors].mean()],
            rtol=1e-6,
        )
        assert report(tmp_path)["errors"][name] == errors.sum()


def test_per_epoch_roc_auc_is_within_reported_error_bound(spark, data_dir, stages):
    x, y, *_ = stages
    design = slow.add_intercept_column(np.clip(slow.standardise(x, x), -8, 8))
    coefs = np.zeros(9)
    result = frame(classifiers.epoch_roc_areas(spark, data_dir), "epoch")
    assert result.epoch.tolist() == list(range(len(result))) and len(result) > 100
    for row in result.itertuples():
        coefs = coefs - 0.1 * (
            (slow.sigmoid(design @ coefs) - y) @ design + np.append(0.1 * coefs[:-1], 0)
        ) / len(y)
        assert abs(row.roc_auc - slow.roc_auc(y, design @ coefs)) <= min(
            row.max_error, 0.002
        )


def read_valid_embeddings(data_dir) -> pd.DataFrame:
    pdf = load(data_dir, "embeddings").sort_values("vec_id")
    return pdf[
        [
            vector is not None and len(vector) == 64 and np.isfinite(vector).all()
            for vector in pdf.embedding
        ]
    ]


def test_principal_components(spark, data_dir):
    x = np.stack(read_valid_embeddings(data_dir).embedding).astype(float)
    _, singular_values, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:10]])
    result = frame(
        embeddings.principal_components(spark, data_dir), "vec_id", "component"
    )
    assert_allclose(result.score, ((x - x.mean(axis=0)) @ axes.T).ravel(), atol=1e-10)
    assert_allclose(
        result.explained_ratio[:10],
        (singular_values**2 / (singular_values**2).sum())[:10],
    )


def test_pca_multiclass_model(spark, data_dir):
    pdf = read_valid_embeddings(data_dir).dropna(subset="label")
    result = frame(embeddings.pca_multiclass_model(spark, data_dir), "vec_id")
    train = slow.assert_holdout(result.split)
    x = np.stack(pdf.embedding).astype(float)
    centred = x - x[train].mean(axis=0)
    z = centred @ np.linalg.svd(centred[train], full_matrices=False)[2][:10].T
    classes, model = slow.multinomial(z[train], pdf.label.to_numpy()[train])
    expected = slow.softmax(slow.add_intercept_column(z) @ model)
    assert_allclose(result.probability, expected.max(axis=1), atol=1e-8)
    assert result.prediction.tolist() == classes[expected.argmax(axis=1)].tolist()
