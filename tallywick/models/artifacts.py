"""JSON artifacts passed from training jobs to scoring jobs, validated on both save and load."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tallywick.models.linear import LinearModel, Scaling
from tallywick.sources.files import read_bytes, write_json

# Required fields in a served model artifact.
_MODEL_FIELDS = (
    "model_version",
    "schema_version",
    "n_features",
    "weights",
    "bias",
    "mu",
    "sigma",
)


class InvalidArtifact(ValueError):
    """Raised when a model, scaler or policy fails validation."""


def _parse_artifact(content: bytes, required_fields: Sequence[str]) -> dict[str, Any]:
    try:
        payload = json.loads(content)
    except ValueError as error:
        raise InvalidArtifact(f"the file is not JSON: {error}") from error
    missing = [
        name
        for name in required_fields
        if not isinstance(payload, dict) or payload.get(name) is None
    ]
    if missing:
        raise InvalidArtifact(f"missing fields: {', '.join(missing)}")
    return payload


def _is_finite_number(value: Any) -> bool:
    return (
        isinstance(value, (int, float))
        and not isinstance(value, bool)
        and np.isfinite(float(value))
    )


def _deserialize_model(payload: Mapping[str, Any]) -> LinearModel:
    n_features = payload["n_features"]
    if not isinstance(n_features, int) or n_features < 1:
        raise InvalidArtifact("n_features must be a positive whole number")
    for name in ("weights", "mu", "sigma"):
        if not isinstance(payload[name], list) or len(payload[name]) != n_features:
            raise InvalidArtifact(f"{name} must list {n_features} values")
    if not all(
        map(
            _is_finite_number,
            [*payload["weights"], *payload["mu"], *payload["sigma"], payload["bias"]],
        )
    ):
        raise InvalidArtifact("weights, bias, mu and sigma must be finite numbers")
    if 0 in payload["sigma"]:
        raise InvalidArtifact("sigma must not hold a zero")
    weights, mu, sigma = (
        np.array(payload[name], dtype=float) for name in ("weights", "mu", "sigma")
    )
    return LinearModel(Scaling(mu, sigma), weights, float(payload["bias"]))


def _serialize_model(model: LinearModel) -> dict[str, Any]:
    payload = {
        "n_features": len(model.weights),
        "weights": model.weights.tolist(),
        "bias": model.bias,
        "mu": model.scaling.centre.tolist(),
        "sigma": model.scaling.scale.tolist(),
    }
    _deserialize_model(payload)
    return payload


@dataclass(frozen=True)
class ServedModel:
    """A versioned linear or logistic model. ``sha256`` is the checksum of the file it was loaded from."""

    model: LinearModel
    model_version: str
    schema_version: str
    sha256: str | None = None

    @classmethod
    def parse(cls, content: bytes) -> ServedModel:
        payload = _parse_artifact(content, _MODEL_FIELDS)
        digest = hashlib.sha256(content).hexdigest()
        return cls(
            _deserialize_model(payload),
            str(payload["model_version"]),
            str(payload["schema_version"]),
            digest,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ServedModel:
        return cls.parse(read_bytes(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        if self.model.scaling.lower is not None:
            raise InvalidArtifact(
                "a served model cannot limit its features; use save_scaled_model"
            )
        versions = {
            "model_version": self.model_version,
            "schema_version": self.schema_version,
        }
        write_json(spark, path, {**versions, **_serialize_model(self.model)})


@dataclass(frozen=True)
class ThresholdPolicy:
    """The probability threshold at or above which a request is labelled 1.

    With multiple policies, each applies to requests received at or after its ``effective_from`` ISO timestamp.
    """

    policy_version: str
    threshold: float
    metric_used: str = "unknown"
    validation_auc: float | None = None
    date_utc: str | None = None
    effective_from: str | None = None

    def __post_init__(self) -> None:
        if not (_is_finite_number(self.threshold) and 0 <= self.threshold <= 1):
            raise InvalidArtifact("the threshold must lie in [0, 1]")
        try:
            tzinfo = self.start.tzinfo
        except (TypeError, ValueError) as error:
            raise InvalidArtifact(
                f"effective_from is not an ISO time: {self.effective_from!r}"
            ) from error
        if tzinfo:
            raise InvalidArtifact(
                "effective_from must not name a time zone, since arrival times have none"
            )

    @property
    def start(self) -> datetime:
        return (
            datetime.fromisoformat(self.effective_from)
            if self.effective_from
            else datetime.min
        )

    @classmethod
    def parse(cls, content: bytes) -> ThresholdPolicy:
        payload = _parse_artifact(content, ("policy_version", "threshold"))
        payload["policy_version"] = str(payload["policy_version"])
        return cls(
            **{
                field.name: payload[field.name]
                for field in fields(cls)
                if field.name in payload
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ThresholdPolicy:
        return cls.parse(read_bytes(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))


def save_scaled_model(
    spark: SparkSession, folder: str, model: LinearModel, features: Sequence[str]
) -> None:
    """Save a model, its feature names and any clipping bounds as ``scaler.json`` and ``model.json``."""
    payload = _serialize_model(model)
    scaling = model.scaling
    scaler = {
        "features": features,
        "mu": payload.pop("mu"),
        "sigma": payload.pop("sigma"),
    }
    write_json(
        spark,
        f"{folder}/scaler.json",
        {**scaler, "lower": scaling.lower, "upper": scaling.upper},
    )
    write_json(spark, f"{folder}/model.json", payload)


def load_scaled_model(
    spark: SparkSession, folder: str
) -> tuple[LinearModel, list[str]]:
    """Load the model and feature names written by ``save_scaled_model``. A null bound means unbounded on that side."""
    scaler = _parse_artifact(
        read_bytes(spark, f"{folder}/scaler.json"), ("features", "mu", "sigma")
    )
    model = _deserialize_model(
        {
            **scaler,
            **_parse_artifact(
                read_bytes(spark, f"{folder}/model.json"), _MODEL_FIELDS[2:5]
            ),
        }
    )
    n_features = len(model.weights)
    lower, upper = (
        np.array(
            [
                default_bound if bound is None else bound
                for bound in scaler.get(name) or [None] * n_features
            ]
        )
        for name, default_bound in (("lower", -np.inf), ("upper", np.inf))
    )
    if not len(scaler["features"]) == len(lower) == len(upper) == n_features:
        raise InvalidArtifact(f"the scaler must describe {n_features} features")
    scaling = Scaling(model.scaling.centre, model.scaling.scale, lower, upper)
    return LinearModel(scaling, model.weights, model.bias), scaler["features"]
