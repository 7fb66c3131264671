"""Helpers for moving small results between Spark and the driver, with a row limit on collection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 100_000


class TooManyRowsError(ValueError):
    """Raised when a result that is expected to be small exceeds its row limit."""


def collect_bounded(
    df: DataFrame, what: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"more than {limit} {what}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )
