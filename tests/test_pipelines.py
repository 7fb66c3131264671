"""Tests for saving and reloading pipelines and applying them to raw data."""

from __future__ import annotations

import json
import math
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tallywick.models.artifacts import InvalidArtifact
from tallywick.operators.encoding import OrdinalEncoder
from tallywick.pipelines import classifiers
from tallywick.pipelines.persistence import load_model
from tallywick.pipelines.steps import (
    CapOutliers,
    EncodeOneHot,
    EncodeOrdinal,
    ImputeMissing,
    FittedStep,
    ScaleFeatures,
)
from tallywick.plans import clicks, deployment, embeddings, fleet
from tallywick.sources.tables import read_table
from tests import brute_force as slow
from tests.tables import make_df_from_columns, frame, load, make_df_from_rows

COLUMN_PARAMS = {"features": ["size", "colour"], "key": "id"}
RAW_SCHEMA = "id bigint, size double, colour string, shape string"
# Synthetic rows to score: a typical row, unseen categories, an extreme outlier, and three with a missing feature.
NEW_ROWS = [
    (0, 0.5, "red", "round"),
    (1, 0.5, "mauve", "star"),
    (2, 1e9, "blue", None),
    (3, None, "red", "flat"),
    (4, math.nan, "red", "flat"),
    (5, 0.5, None, "flat"),
]


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(8)
    size = rng.normal(size=400)
    colour = rng.choice(["red", "green", "blue"], 400)
    label = (rng.random(400) < slow.sigmoid(3 * size + (colour == "red"))).astype(int)
    shape = rng.choice(["round", "flat"], 400)
    return make_df_from_columns(
        spark, id=np.arange(400), size=size, colour=colour, shape=shape, label=label
    ).coalesce(1)


@pytest.fixture(scope="module")
def preparation(train):
    return Pipeline(
        stages=[CapOutliers(columns=["size"]), EncodeOrdinal(columns=["colour"])]
    ).fit(train)


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (classifiers.LogisticClassifier, {}),
        (classifiers.LogisticClassifier, {"multinomial": True}),
        (classifiers.BaggedLogisticClassifier, {"members": 5, "feature_share": 1.0}),
        (classifiers.AdaBoostClassifier, {"members": 2}),
        (classifiers.TreeClassifier, {"max_depth": 2}),
        (classifiers.ForestClassifier, {"trees": 3}),
        (
            classifiers.BoostedTreesClassifier,
            {"stages": 3, "max_depth": 2, "rate": 0.5},
        ),
        (
            classifiers.BoostedTreesClassifier,
            {"stages": 3, "max_leaves": 5, "rate": 0.5, "texts": ["shape"]},
        ),
        (classifiers.SvmClassifier, {}),
        (classifiers.SvmClassifier, {"kernel": "rbf", "landmarks": 16}),
    ],
)
def test_reloaded_classifier_produces_identical_scores(
    spark, train, preparation, tmp_path, kind, settings
):
    model = kind(**COLUMN_PARAMS, **settings).fit(preparation.transform(train))
    model.save(f"{tmp_path}/stage")
    raw_df = make_df_from_rows(spark, NEW_ROWS, RAW_SCHEMA).union(
        train.drop("label").withColumn("id", train.id + 10)
    )
    stages = model, classifiers.FittedClassifier.load(f"{tmp_path}/stage")
    expected, actual = (
        frame(stage.transform(preparation.transform(raw_df.coalesce(1))), "id")
        for stage in stages
    )
    pd.testing.assert_frame_equal(expected, actual, check_exact=True)
    assert (
        actual.id[actual.score.isna()].tolist()
        == actual.id[actual.prediction.isna()].tolist()
        == [3, 4, 5]
    )
    assert actual["shape"][:3].tolist() == ["round", "star", None]
    assert (actual.prediction[6:].to_numpy() == frame(train, "id").label).mean() > 0.75


def test_reloaded_steps_preserve_fitted_state(spark, train, tmp_path):
    steps = [
        ImputeMissing(strategies={"size": "median", "colour": "mode"}),
        CapOutliers(columns=["size"], reach=0.0),
    ]
    steps += [
        ScaleFeatures(columns=["size"], method="clipped_minmax"),
        EncodeOneHot(columns=["shape"]),
    ]
    high_cardinality_step = FittedStep(
        OrdinalEncoder.fit(train, ["colour"], literal_levels=1), ["colour"]
    )
    Pipeline(stages=[*steps, high_cardinality_step]).fit(train).save(
        f"{tmp_path}/model"
    )
    result = frame(
        PipelineModel.load(f"{tmp_path}/model").transform(
            make_df_from_rows(spark, NEW_ROWS, RAW_SCHEMA)
        ),
        "id",
    )
    q1, median, q3 = frame(train)["size"].quantile([0.25, 0.5, 0.75])
    expected = (np.array([0.5, 0.5, q3, median, median, 0.5]) - q1) / (q3 - q1)
    assert result["size"].tolist() == pytest.approx(expected)
    assert result.colour[:3].tolist() == [2, -1, 0] and result.colour.notna().all()
    assert result[["shape_flat", "shape_round"]][:4].to_numpy().tolist() == [
        [0, 1],
        [0, 0],
        [0, 0],
        [1, 0],
    ]


def test_estimators_support_mllib_tuning_and_persistence(train, preparation, tmp_path):
    tree = classifiers.TreeClassifier(**COLUMN_PARAMS, criterion="entropy")
    grid = ParamGridBuilder().addGrid(tree.max_depth, [1, 3]).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    search = TrainValidationSplit(
        estimator=tree, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    assert search.fit(preparation.transform(train)).bestModel.fitted.tree.depth == 3
    tree.save(f"{tmp_path}/tree")
    assert classifiers.TreeClassifier.load(f"{tmp_path}/tree").settings == tree.settings


def test_rejects_invalid_settings_inputs_and_artifacts(train, preparation, tmp_path):
    with pytest.raises(TypeError, match="no setting depth"):
        classifiers.ForestClassifier(depth=3)
    with pytest.raises(ValueError, match="needs a key"):
        classifiers.ForestClassifier(features=["size"]).fit(train)
    with pytest.raises(ValueError, match="lack the columns"):
        preparation.transform(train.drop("size"))
    # Write a fake metadata file that references a type other than a fitted step.
    (tmp_path / "metadata").mkdir()
    invalid_metadata = {
        "class": "",
        "format": 1,
        "columns": [],
        "fitted": {"type": "Popen", "value": {}},
    }
    (tmp_path / "metadata" / "part-00000").write_text(json.dumps(invalid_metadata))
    with pytest.raises(InvalidArtifact, match="unknown type"):
        FittedStep.load(str(tmp_path))


@pytest.mark.parametrize(
    ("job", "table", "column", "score"),
    [
        (clicks.click_model_training, "ad_visits", "probability", "score"),
        (
            embeddings.pca_multiclass_model,
            "embeddings",
            "probability",
            "array_max(score)",
        ),
        (fleet.linear_svm, "drivers", "margin", "score"),
    ],
)
def test_saved_model_reproduces_training_job_scores(
    spark, data_root, tmp_path, job, table, column, score
):
    raw_df = read_table(spark, data_root / "sf0.001", table)
    expected = frame(job(spark, data_root / "sf0.001", tmp_path))
    scored_df = (
        load_model(spark, tmp_path / "model")
        .transform(raw_df)
        .selectExpr(raw_df.columns[0], f"{score} AS reloaded")
    )
    assert expected.merge(
        frame(scored_df), how="left"
    ).reloaded.tolist() == pytest.approx(expected[column].tolist())


@pytest.fixture(scope="module")
def deployed(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("deployed")
    return output_dir, frame(
        deployment.saved_model_scoring(spark, data_dir, output_dir), "model", "row_key"
    )


@pytest.mark.parametrize(
    ("model", "table", "needed", "least_area"),
    [
        ("regularized", "census", [], 0.81),
        ("rbf", "drivers", fleet.DRIVING_FEATURES, 0.85),
    ],
)
def test_saved_models_score_every_raw_row(
    deployed, data_dir, model, table, needed, least_area
):
    raw = load(data_dir, table).replace([np.inf, -np.inf], np.nan)
    raw, scored = raw.sort_values(raw.columns[0]), deployed[1].query("model == @model")
    assert scored.row_key.tolist() == raw.iloc[:, 0].tolist()
    assert (
        scored.score.isna().tolist()
        == scored.prediction.isna().tolist()
        == raw[needed].isna().any(axis=1).tolist()
    )
    unused = scored[scored.split == "unused"]
    test = scored[scored.split == "test"]
    assert (
        scored.label.isna().sum() == unused.label.isna().sum() == len(unused)
        and unused.score.notna().any()
    )
    assert (test.prediction == (test.score > (0 if model == "rbf" else 0.5))).all()
    assert slow.roc_auc(test.label, test.score) >= least_area
    feature_values = [raw[name].to_numpy() for name in raw.columns[1:-1]]
    assert scored.groupby(feature_values).score.nunique().max() == 1


NEW_SESSION_SCORING_SCRIPT = """
import sys
from tallywick.pipelines.persistence import load_model
from tallywick.session import build_session

data, folder = sys.argv[1:]
settings = {"spark.checkpoint.dir": f"{folder}/shared", "spark.sql.warehouse.dir": f"{folder}/warehouse"}
spark = build_session("another", "local[1]", settings)
for model, table, answer in (("forest", "stores", "high"), ("regularized", "census", "income")):
    raw = spark.read.parquet(f"{data}/{table}.parquet").drop(answer)
    scored = load_model(spark, f"{folder}/models/{model}").transform(raw)
    scored.select(raw.columns[0], "score").toDF("row_key", "score").write.parquet(f"{folder}/scores/model={model}")
"""


def test_saved_models_produce_identical_scores_in_new_session(deployed, data_dir):
    output_dir, expected = deployed
    command = [sys.executable, "-c", NEW_SESSION_SCORING_SCRIPT, data_dir, output_dir]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=300)
    joined = pd.read_parquet(output_dir / "scores").merge(
        expected, on=["model", "row_key"]
    )
    assert len(joined) == expected.model.isin(
        ["forest", "regularized"]
    ).sum() and joined.score_x.equals(joined.score_y)
