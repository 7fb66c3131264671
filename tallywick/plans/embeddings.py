"""Dimensionality reduction of 64-dimensional embeddings with principal component analysis (PCA)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, posexplode_outer

from tallywick.functions.columns import number_at
from tallywick.functions.numeric import is_valid_vector
from tallywick.models.logistic import fit_multinomial
from tallywick.models.pca import PrincipalComponents
from tallywick.operators.blocks import matrix_column
from tallywick.operators.evaluation import overall_accuracy
from tallywick.operators.moments import compute_moments
from tallywick.operators.splits import TEST, TRAIN, filter_split, with_holdout
from tallywick.pipelines.classifiers import FittedClassifier
from tallywick.pipelines.steps import array_to_columns
from tallywick.plans.predictions import save_pipeline_model
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = ["pca_multiclass_model", "principal_components"]

EMBEDDING_DIM = 64


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").where(
        is_valid_vector("embedding", EMBEDDING_DIM)
    )


def principal_components(
    spark: SparkSession, data_dir: str, components: int = 10
) -> DataFrame:
    """Project each embedding onto the top principal components and include their explained variance ratios."""
    embeddings_df = _read_valid_embeddings(spark, data_dir)
    embedding_col = col("embedding")
    pca = PrincipalComponents.fit(
        compute_moments(embeddings_df, embedding_col, EMBEDDING_DIM), components
    )
    projected_df = embeddings_df.select(
        "vec_id", matrix_column(pca.apply, embedding_col, vector=True).alias("scores")
    )
    return projected_df.select("vec_id", posexplode_outer("scores")).select(
        "vec_id",
        expr("pos + 1 AS component"),
        expr("col AS score"),
        number_at(pca.explained_ratio, "pos").alias("explained_ratio"),
    )


def pca_multiclass_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 10,
) -> DataFrame:
    """Classify the labelled embeddings with a multinomial model on their top principal components.

    PCA and the classifier are both fitted on the training set. Reports the test accuracy and the explained variance.
    """
    embeddings_df = with_holdout(
        _read_valid_embeddings(spark, data_dir).where("label IS NOT NULL"), ["vec_id"]
    )
    train_df = filter_split(embeddings_df, TRAIN)
    embedding_col = col("embedding")
    pca = PrincipalComponents.fit(
        compute_moments(train_df, embedding_col, EMBEDDING_DIM), components
    )
    model = fit_multinomial(train_df, embedding_col, "label", pca, components)
    scored_df = embeddings_df.withColumn(
        "chances", matrix_column(model.probabilities, embedding_col, vector=True)
    ).select(
        "vec_id",
        "label",
        "split",
        model.likeliest("chances").alias("prediction"),
        array_max("chances").alias("probability"),
    )
    output = JobOutput(spark, "pca_multiclass_model", output_dir)
    feature_cols = [f"e{i}" for i in range(EMBEDDING_DIM)]
    save_pipeline_model(
        output,
        array_to_columns("embedding", feature_cols),
        FittedClassifier(model, feature_cols),
    )
    output.report(
        test_accuracy=overall_accuracy(
            filter_split(scored_df, TEST), "label", "prediction"
        ),
        explained_ratio=pca.explained_ratio,
    )
    return scored_df
