"""Read and write CSV files with a header, preserving quotes, whitespace and embedded newlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.operators.cleaning import nan_to_null
from tallywick.sources.versions import VersionedFolder

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the number of rows per file.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> str:
    """Publish ``df`` as a new version of the CSV export under ``path`` and return the version's path.

    Nulls, NaN and empty strings are written as empty fields.
    """
    writer = nan_to_null(df).write.format("csv")
    writer.options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    return VersionedFolder(df.sparkSession, path).publish(writer)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    drop_index: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a ``write_csv`` export or any other CSV file or directory. Empty fields are read as null.

    ``schema`` is applied by position; without it, column names come from the header and types are
    inferred in an extra pass. ``drop_index`` drops the first column. Disable ``multi_line`` for large
    files without embedded newlines so that Spark can split them across tasks.
    """
    version_path = VersionedFolder(spark, path).latest()
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    if version_path:
        reader = reader.option("lineSep", "\n")
    df = reader.csv(version_path or path, schema=schema, inferSchema=schema is None)
    return df.drop(df.columns[0]) if drop_index else df
