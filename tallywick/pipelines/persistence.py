"""Persistence for fitted stages: state is saved as JSON, with Parquet tables for parts that scale with the data.

Nothing is pickled. Each stage declares an allowlist of state types, and no others are deserialised.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import fields
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tallywick.models.artifacts import InvalidArtifact
from tallywick.sources.versions import VersionedFolder

FORMAT_VERSION = 1


class FittedStage(Model, MLWritable, MLReadable):
    """Pipeline stage that applies ``fitted``, an instance of one of its ``state_types``, to the input ``columns``."""

    state_types: ClassVar[Sequence[type]] = ()

    def __init__(self, fitted: Any, columns: Sequence[str]):
        super().__init__()
        self.fitted, self.columns = fitted, list(columns)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def _require_columns(self, df: DataFrame) -> None:
        if missing := [name for name in self.columns if name not in df.columns]:
            raise ValueError(
                f"the rows lack the columns {missing} that this stage was fitted on"
            )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version published under ``path``, falling back to a model saved directly at ``path``."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(VersionedFolder(spark, str(path)).latest() or str(path))
    )


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        tables: list[DataFrame] = []
        fitted_state = self._plain(self.stage.fitted, tables)
        metadata = {
            "format": FORMAT_VERSION,
            "columns": self.stage.columns,
            "fitted": fitted_state,
        }
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, metadata)
        for index, table in enumerate(tables):
            table.write.parquet(f"{path}/table{index}")

    def _plain(self, value: Any, tables: list[DataFrame]) -> Any:
        """Serialise ``value`` to JSON-compatible types, encoding non-JSON values as objects with a ``type`` tag."""
        if type(value) in self.stage.state_types:
            field_values = {
                field.name: self._plain(getattr(value, field.name), tables)
                for field in fields(value)
            }
            return {"type": type(value).__name__, "value": field_values}
        if isinstance(value, DataFrame):
            tables.append(value)
            return {"type": "table", "value": len(tables) - 1}
        if isinstance(value, np.ndarray):
            elements = self._plain(value.ravel().tolist(), tables)
            return {"type": "array", "value": [value.dtype.name, value.shape, elements]}
        if isinstance(value, Mapping):
            return {
                "type": "mapping",
                "value": {
                    key: self._plain(item, tables) for key, item in value.items()
                },
            }
        if isinstance(value, (list, tuple)):
            return [self._plain(item, tables) for item in value]
        if isinstance(value, np.generic):
            return self._plain(value.item(), tables)
        if isinstance(value, float) and not math.isfinite(value):
            return {"type": "float", "value": repr(value)}
        if value is None or isinstance(value, (int, float, str)):
            return value
        raise TypeError(
            f"a {type(value).__name__} cannot be saved in a {type(self.stage).__name__}"
        )


class _StageReader(MLReader):
    def __init__(self, stage_type: type[FittedStage]):
        super().__init__()
        self.stage_type = stage_type
        self.known = {
            state_type.__name__: state_type for state_type in stage_type.state_types
        }

    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        if metadata.get("format") != FORMAT_VERSION:
            raise InvalidArtifact(
                f"{path} has format {metadata.get('format')}, not {FORMAT_VERSION}"
            )
        return self.stage_type(
            self._rebuilt(metadata["fitted"], path), metadata["columns"]
        )._resetUid(metadata["uid"])

    def _rebuilt(self, payload: Any, path: str) -> Any:
        match payload:
            case {"type": "table", "value": int(index)}:
                return self.sparkSession.read.parquet(f"{path}/table{index}")
            case {"type": "array", "value": [dtype, shape, values]}:
                return np.array(self._rebuilt(values, path), dtype).reshape(shape)
            case {"type": "float", "value": text}:
                return float(text)
            case {"type": type_name, "value": dict(field_values)} if (
                type_name == "mapping" or type_name in self.known
            ):
                return self.known.get(type_name, dict)(
                    **{
                        key: self._rebuilt(value, path)
                        for key, value in field_values.items()
                    }
                )
            case dict():
                raise InvalidArtifact(
                    f"{path} holds the unknown type {payload.get('type')!r}"
                )
            case list():
                return [self._rebuilt(item, path) for item in payload]
        return payload
