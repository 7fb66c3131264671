"""Versioned directories, where each write publishes a new version instead of overwriting data."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.sources.files import glob_paths, write_bytes

_COMMIT_MARKER = "_PUBLISHED"


class Writer(Protocol):
    def save(self, path: str) -> None:
        """Write a table or model to a directory that does not exist yet."""


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions. Readers see the latest committed version.

    Each write goes to its own subdirectory and becomes visible only once its commit marker exists. An interrupted
    run therefore leaves the previous version intact, and a new version can be derived from the previous one.
    Versions are never deleted. Assumes a single writer.
    """

    spark: SparkSession
    path: str

    def published(self) -> list[str]:
        """Return the paths of all published versions, oldest first."""
        return [
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, f"{self.path}/v*-*/{_COMMIT_MARKER}")
        ]

    def latest(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        return max(self.published(), default=None)

    def next_number(self) -> int:
        latest_path = self.latest()
        return (
            int(latest_path.rpartition("/v")[2].partition("-")[0]) + 1
            if latest_path
            else 0
        )

    def publish(
        self,
        writer: Writer,
        version: int | None = None,
        complete: Callable[[str], None] | None = None,
    ) -> str:
        """Write and commit ``version`` (the next version by default) and return its path.

        ``complete`` is a pre-commit hook that receives this path and can write additional files.
        """
        version = self.next_number() if version is None else version
        version_path = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        writer.save(version_path)
        if complete:
            complete(version_path)
        write_bytes(self.spark, f"{version_path}/{_COMMIT_MARKER}", b"\n")
        return version_path

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest published version as Parquet."""
        latest_path = self.latest()
        if latest_path is None:
            raise FileNotFoundError(f"{self.path} holds no published version")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            latest_path
        )
