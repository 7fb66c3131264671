"""DataFrame helpers for the text operators: join keys, temporary column names and size-bounded text batching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywick.functions.columns import ColumnOrName, as_column, as_columns
from tallywick.session import ship_package

SLICE_BYTES = 1 << 19
_OUTPUT_BATCH_BYTES = 4 << 20


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast the column to a string, replacing null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def row_key(id_column: str, *content_columns: ColumnOrName) -> Column:
    """Build a join key that distinguishes rows even with null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(
        as_column(id_column).alias("id"),
        xxhash64(*as_columns(content_columns)).alias("content"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def get_column_type(df: DataFrame, column: ColumnOrName) -> str:
    return df.select(as_column(column)).dtypes[0][1]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join, for inputs that grow with the corpus.

    This stops Spark from broadcasting it based on its compressed size or sorting the wide side, and keeps the
    query plan the same at any corpus size.
    """
    return df.hint("shuffle_hash")


def left_join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key``, adding the matched row as the struct ``output_column`` (null if none)."""
    key_column = unique_column_name(df, "key")
    right = lookup_df.select(
        col("key").alias(key_column),
        F.struct(*lookup_df.drop("key").columns).alias(output_column),
    )
    return (
        df.withColumn(key_column, key)
        .join(with_shuffle_hash_hint(right), key_column, "left")
        .drop(key_column)
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each covering at most ``slice_bytes`` plus one text."""
    # Apply a minimum size per text, since some results use a fixed amount of memory per row.
    sizes = np.maximum(pc.binary_length(texts).to_numpy().astype(np.int64), 256)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    column: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one value per text. Input slices are sized to fit the CPU cache."""
    ship_package()

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again when filtering on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, transferring the data in size-bounded Arrow batches.

    Numeric arrays are passed as NumPy arrays.
    """
    ship_package()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield from zip(*map(_to_python_values, batch.slice(start, 256).columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_batches(
            func(iter_rows(batches)), _estimate_row_bytes, _OUTPUT_BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_batches(
    items: Iterable, size_func: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _to_python_values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )


def _estimate_row_bytes(row: Sequence) -> int:
    return 256 + sum(
        len(value) for value in row if isinstance(value, (str, bytes, np.ndarray))
    )
