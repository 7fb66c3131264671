"""Model persistence, scoring and reporting helpers shared by the classifier jobs."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from tallywick.operators.evaluation import overall_accuracy, predicted
from tallywick.operators.splits import TEST, TRAIN, filter_split
from tallywick.sources.outputs import JobOutput


def save_pipeline_model(
    output: JobOutput, *stages: Transformer, name: str = "model"
) -> None:
    """Save the stages as a ``PipelineModel`` that scores raw rows, if an output directory was specified."""
    if output.is_named:
        output.model(name, PipelineModel(list(stages)))


def train_and_score(
    output: JobOutput, pipeline: Pipeline, df: DataFrame, key_col: str
) -> DataFrame:
    """Fit the pipeline on the training set, save it, and return ``probability`` and ``prediction`` for all rows."""
    model = pipeline.fit(filter_split(df, TRAIN))
    save_pipeline_model(output, *model.stages)
    scored_df = model.transform(df).selectExpr(
        key_col, "label", "split", "score AS probability"
    )
    return predict_and_report(output, scored_df, "probability")


def predict_and_report(
    output: JobOutput,
    scored_df: DataFrame,
    score_col: str,
    above: float = 0.5,
    **report_fields: Any,
) -> DataFrame:
    """Add ``prediction`` (1 if the score strictly exceeds the ``above`` threshold) and report the test accuracy."""
    predictions_df = scored_df.withColumn(
        "prediction", predicted(score_col, above, strict=True)
    )
    output.report(
        test_accuracy=overall_accuracy(
            filter_split(predictions_df, TEST), "label", "prediction"
        ),
        **report_fields,
    )
    return predictions_df
