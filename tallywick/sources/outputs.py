"""Write a job's side outputs: exports, tables, models and a report."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, Row, SparkSession

from tallywick.operators.bounded import collect_bounded
from tallywick.session import run_concurrently, make_unique_path
from tallywick.sources.csv import write_csv
from tallywick.sources.files import plain, write_json
from tallywick.sources.versions import VersionedFolder

RESULT = "result"

_STORED_IN_ATTR = "_tallywick_stored_in"

logger = logging.getLogger("tallywick")


class JobOutput:
    """A job's output directory. Defaults to a unique path in the shared directory."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.is_named = bool(folder)
        self.folder = (
            str(folder).rstrip("/") if folder else make_unique_path(spark, job)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def report(self, **metrics: Any) -> None:
        """Log the job's metrics and save them as ``report.json``.

        Values may be small DataFrames or zero-argument callables, which are evaluated concurrently.
        """
        actions = {
            name: (
                partial(collect_bounded, value, f"rows of {name}")
                if isinstance(value, DataFrame)
                else value
            )
            for name, value in metrics.items()
            if isinstance(value, DataFrame)
            or (callable(value) and not isinstance(value, Row))
        }
        metrics.update(zip(actions, run_concurrently(self.spark, *actions.values())))
        logger.info("%s: %s", self.job, json.dumps(plain(metrics), ensure_ascii=False))
        write_json(self.spark, self.path("report.json"), metrics)

    def csv(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as CSV with a header and return the output path."""
        location = write_csv(df, self.path(name))
        logger.info("%s: wrote %s", self.job, location)
        return location

    def model(self, name: str, model: MLWritable) -> str:
        """Publish a fitted pipeline or stage as a new version under ``name`` and return its path."""
        location = self.versions(name).publish(model.write().session(self.spark))
        logger.info("%s: saved %s", self.job, location)
        return location

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back to avoid recomputation.

        The write is skipped if ``df`` was returned by a previous call for the same path.
        """
        if vars(df).get(_STORED_IN_ATTR) == self.path(name):
            return df
        location = self.versions(name).publish(
            df.write.format("parquet").partitionBy(*partition_by)
        )
        logger.info("%s: wrote %s", self.job, location)
        materialized_df = (
            self.spark.read.schema(df.schema).parquet(location).select(df.columns)
        )
        setattr(materialized_df, _STORED_IN_ATTR, self.path(name))
        return materialized_df
