"""Helpers for building test DataFrames and for reading, writing and comparing tables outside Spark."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def load(data_dir, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def write_rows(output_dir: Path, name: str, rows: list[tuple], like: str) -> str:
    """Write rows to Parquet using the schema of the same-named table in directory ``like``."""
    schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
    output_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_df_from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from rows, preserving NaN values."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_df_from_columns(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def run_duckdb(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def frame(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert ``df`` to pandas. If ``key_columns`` are given, assert they form a unique key and sort by them."""
    pdf = df.toArrow().to_pandas()
    if key_columns:
        assert not pdf.duplicated(list(key_columns)).any()
        pdf = pdf.sort_values(list(key_columns)).reset_index(drop=True)
    return pdf


def report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def _order(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded = [
        float(f"{value:.7g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]
    return exact, rounded, [value is None for value in row]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_order)
        for table in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
