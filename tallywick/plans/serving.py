"""Batch scoring of logged requests using versioned model artifacts. Duplicate requests produce a single response."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallywick.functions.numeric import sigmoid
from tallywick.functions.recode import map_values
from tallywick.models.artifacts import ServedModel, ThresholdPolicy
from tallywick.models.serving import (
    apply_threshold_policies,
    score_requests,
    validate_requests,
)
from tallywick.sources.files import read_bytes
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = ["linear_request_scoring", "logistic_request_scoring", "request_validation"]

# Default artifacts in the package's ``served`` directory, used when a job is not given a path.
LINEAR_MODEL_FILE = "linear_model.json"
LOGISTIC_MODEL_FILE = "logistic_model.json"
POLICY_FILES = ("policies/policy_v1.json", "policies/policy_v2.json")


def read_serving_artifact(
    spark: SparkSession, path: str | None, default_file: str
) -> bytes:
    """Read the artifact at ``path``, or the packaged ``default_file`` if no path is given."""
    return (
        read_bytes(spark, path)
        if path
        else files(__package__).joinpath("served", default_file).read_bytes()
    )


def _read_score_requests(
    spark: SparkSession, data_dir: str, services: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").where(
        col("service").isin(*services)
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against its service's schema, and return the first validation error, if any."""
    models_by_service = {
        service: ServedModel.parse(read_serving_artifact(spark, None, model_file))
        for service, model_file in (
            ("linear", LINEAR_MODEL_FILE),
            ("logistic", LOGISTIC_MODEL_FILE),
        )
    }
    schema_version = map_values(
        "service",
        {
            service: artifact.schema_version
            for service, artifact in models_by_service.items()
        },
    )
    num_features = map_values(
        "service",
        {
            service: len(artifact.model.weights)
            for service, artifact in models_by_service.items()
        },
    )
    validated = validate_requests(
        _read_score_requests(spark, data_dir, list(models_by_service)),
        "body",
        schema_version,
        num_features,
    )
    return validated.select("request_id", "service", "error").distinct()


def linear_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score each valid request to the linear service, and report the SHA-256 of the model file used."""
    artifact = ServedModel.parse(
        read_serving_artifact(spark, model_path, LINEAR_MODEL_FILE)
    )
    output = JobOutput(spark, "linear_request_scoring", output_dir)
    output.report(model_version=artifact.model_version, model_sha256=artifact.sha256)
    scored = score_requests(
        _read_score_requests(spark, data_dir, ["linear"]), "body", artifact
    )
    responses = scored.selectExpr(
        "request_id", "accepted", "margin AS prediction"
    ).distinct()
    return responses.withColumn(
        "model_version", when(col("accepted"), artifact.model_version)
    )


def logistic_request_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Score each valid request to the logistic service, and label it with a separately versioned threshold policy."""
    artifact = ServedModel.parse(
        read_serving_artifact(spark, model_path, LOGISTIC_MODEL_FILE)
    )
    policy = ThresholdPolicy.parse(
        read_serving_artifact(spark, policy_path, POLICY_FILES[0])
    )
    scored = score_requests(
        _read_score_requests(spark, data_dir, ["logistic"]), "body", artifact
    )
    responses = scored.select(
        "request_id", "accepted", sigmoid("margin").alias("probability")
    ).distinct()
    return apply_threshold_policies(responses, [policy]).select(
        *responses.columns,
        "label",
        when(col("accepted"), artifact.model_version).alias("model_version"),
        "threshold_version",
    )
