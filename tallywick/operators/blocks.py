"""Block-wise table aggregation with NumPy.

Model fitting needs matrix-valued aggregates: cross-products, gradients, Hessians and histograms. A *kernel* computes
the partial aggregate for one block of rows. Each task merges its blocks' results, and Spark combines the task results
with a tree reduction. Only the aggregate, whose size is independent of the row count, reaches the driver.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cache, cached_property, partial, reduce
from itertools import pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from tallywick.functions.columns import (
    ColumnOrName,
    as_column,
    columns_to_double_array,
    quoted,
)
from tallywick.session import checkpoint, ship_package, stored

# A block holds the feature matrix ``x`` plus one array per named field, each with one entry per input row.
Block = SimpleNamespace
Features = Sequence[str] | Column
BlockKernel = Callable[[Block], Any]
MergeFunction = Callable[[Any, Any], Any]
BatchEmitter = Callable[[Block], Iterable[pa.RecordBatch]]
BlockReader = Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]

_BLOCK_ROWS = 32_768
_BLOCK_BYTES = 32 << 20
_BLOCK_RECORDS = 1 << 16
_MERGE_FAN_IN = 32
_PACKED_BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PAYLOAD_SCHEMA = StructType([StructField("payload", BinaryType())])


def add(left: Any, right: Any) -> Any:
    """Add two partial results, recursing into lists, tuples and dictionaries."""
    if isinstance(left, dict):
        return {
            **left,
            **{
                key: add(left[key], value) if key in left else value
                for key, value in right.items()
            },
        }
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def row_uniforms(keys: np.ndarray, *seed: int) -> np.ndarray:
    """Return a uniform value in (0, 1) per row, derived only from its key and the seed so retries are deterministic.

    The mixing constants come from SplitMix64 (Steele, Lea and Flood, 2014).
    """
    state = keys.astype(np.uint64)
    state *= np.uint64(0x9E3779B97F4A7C15)
    state += np.uint64(hash(seed) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    state >>= np.uint64(12)
    return (state.view(np.int64) + 0.5) * 2.0**-52


def aggregate_blocks(
    df: DataFrame,
    features: Features,
    kernel: BlockKernel,
    merge: MergeFunction = add,
    **fields: ColumnOrName,
) -> Any:
    """Apply ``kernel`` to each block and merge the results in a single pass. Return ``None`` if ``df`` is empty."""
    input_df = _select_numeric_columns(df, features, fields)
    with _limit_batch_bytes(
        input_df,
        None if any("struct" in dtype for _, dtype in input_df.dtypes) else 2**31 - 1,
    ):
        return _reduce(
            input_df,
            input_df.rdd.getNumPartitions(),
            partial(_batches_to_blocks, list(fields)),
            kernel,
            merge,
        )


def matrix_column(
    function: Callable[[np.ndarray], np.ndarray],
    features: Features,
    vector: bool = False,
) -> Column:
    """Apply ``function`` to the feature matrix in an Arrow UDF, returning doubles, or arrays if ``vector`` is set."""
    ship_package()

    def apply(rows: pa.Array) -> pa.Array:
        return _to_list_array(function(_to_matrix(rows)))

    return arrow_udf(apply, ArrayType(DoubleType()) if vector else DoubleType())(
        _as_array(features)
    )


def score_column(
    function: Callable[[np.ndarray], np.ndarray],
    features: Features,
    vector: bool = False,
) -> Column:
    """Like ``matrix_column``, but return null for rows with a null or non-finite feature."""
    ship_package()

    def apply(rows: pa.Array) -> pa.Array:
        x = _to_matrix(rows)
        is_valid = np.isfinite(x).all(axis=1)
        scores = _to_list_array(function(np.where(is_valid[:, None], x, 0.0)))
        return scores.take(pa.array(np.arange(len(x)), mask=~is_valid))

    return arrow_udf(apply, ArrayType(DoubleType()) if vector else DoubleType())(
        _as_array(features)
    )


def flat_map_blocks(
    df: DataFrame,
    features: Features,
    emit: BatchEmitter,
    schema: str,
    **fields: ColumnOrName,
) -> DataFrame:
    """Flat-map ``emit`` over the blocks of ``df``. Use this when the output size grows with the input."""
    return _flat_map(
        _select_numeric_columns(df, features, fields),
        partial(_batches_to_blocks, list(fields)),
        emit,
        schema,
    )


class Blocks:
    """Cached training data for iterative model fitting. Use as a context manager.

    The columns are written once to a Parquet table in the shared directory and cached as one serialised value per
    block, which avoids row-by-row conversion on each pass. Tasks are stateless between passes, so losing an executor
    only requires rereading its partitions of that table.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        as_type: str = "double",
        **fields: ColumnOrName,
    ):
        self._table = stored(
            _select_numeric_columns(df, features, fields, as_type), "training-rows"
        )
        self._tasks = self._table.rdd.getNumPartitions()
        self._cached = _flat_map(
            self._table,
            partial(_batches_to_blocks, list(fields)),
            _serialise_block,
            _PAYLOAD_SCHEMA,
        ).persist()

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()

    @cached_property
    def rows(self) -> int:
        return self._table.count()

    def reduce(
        self,
        kernel: BlockKernel,
        merge: MergeFunction = add,
        finish: Callable | None = None,
    ) -> Any:
        """Apply ``kernel`` to each block and merge the results in a single pass.

        If ``finish`` is given, it runs on the merged result on an executor and only its output is collected.
        """
        with _limit_batch_bytes(self._cached, _PACKED_BATCH_BYTES):
            total = _reduce(
                self._cached, self._tasks, _deserialise_blocks, kernel, merge, finish
            )
        if total is None:
            raise ValueError("there are no rows to fit on")
        return total

    def flat_map(
        self,
        emit: BatchEmitter,
        schema: str,
        min_partitions: int = 1,
        block_rows: int = 1,
    ) -> DataFrame:
        """Flat-map ``emit`` over all blocks. Use this when the results are too large to merge.

        Blocks are spread over at least ``min_partitions`` partitions and concatenated within each partition until
        they reach ``block_rows`` rows.
        """
        blocks_df = (
            self._cached.repartition(min_partitions)
            if min_partitions > self._tasks
            else self._cached
        )
        return _flat_map(
            blocks_df,
            lambda batches: _coalesce_blocks(_deserialise_blocks(batches), block_rows),
            emit,
            schema,
        )

    def derived(self, function: Callable[[Block], Block]) -> Blocks:
        """Map ``function`` over the blocks and cache the result for reuse. Use as a context manager."""
        blocks = copy(self)
        blocks._cached = self._mapped(function).persist()
        return blocks

    def accumulate(
        self,
        name: str,
        function: Callable[[np.ndarray], np.ndarray],
        restart: bool = False,
    ) -> None:
        """Add ``function(block.x)`` to the field ``name`` of each block, starting from zero if ``restart`` is set.

        The sums are checkpointed, so previous terms are never recomputed, even after an executor is lost.
        """

        def add_term(block: Block) -> Block:
            fields = vars(block)
            term = np.asarray(function(block.x), float)
            return Block(
                **{
                    **fields,
                    name: (
                        fields[name] + term if name in fields and not restart else term
                    ),
                }
            )

        previous_df = self._cached
        with _limit_batch_bytes(previous_df, _PACKED_BATCH_BYTES):
            self._cached = checkpoint(self._mapped(add_term)).persist()
        previous_df.unpersist()

    def _mapped(self, function: Callable[[Block], Block]) -> DataFrame:
        return _flat_map(
            self._cached,
            _deserialise_blocks,
            lambda block: _serialise_block(function(block)),
            _PAYLOAD_SCHEMA,
        )


def _as_array(features: Features) -> Column:
    return (
        features.cast("array<double>")
        if isinstance(features, Column)
        else columns_to_double_array(features)
    )


def _select_numeric_columns(
    df: DataFrame,
    features: Features,
    fields: dict[str, ColumnOrName],
    as_type: str = "double",
) -> DataFrame:
    """Select the features (separate columns or one array column) cast to ``as_type``, followed by ``fields``."""
    if isinstance(features, Column):
        feature_cols = [features.cast(f"array<{as_type}>").alias("_x")]
    else:
        feature_cols = [
            expr(f"cast({quoted(name)} AS {as_type}) AS _x{i}")
            for i, name in enumerate(features)
        ]
    return df.select(
        *feature_cols, *[as_column(value).alias(name) for name, value in fields.items()]
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _to_list_array(values: np.ndarray) -> pa.Array:
    values = np.asarray(values, dtype=float)
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def _convert_arrow_column(column: pa.ChunkedArray) -> np.ndarray | pa.Array:
    """Convert a column to NumPy. Numeric lists become a matrix; struct lists may be ragged and stay in Arrow."""
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    list_array = column.combine_chunks()
    return (
        list_array
        if pa.types.is_struct(column.type.value_type)
        else _to_matrix(list_array)
    )


def _table_to_block(table: pa.Table, names: Sequence[str]) -> Block:
    x = np.column_stack(
        [_convert_arrow_column(column) for column in table.drop_columns(names).columns]
    )
    if not np.isfinite(x).all():
        raise ValueError("features must not be null, NaN or infinite")
    return Block(x=x, **{name: _convert_arrow_column(table[name]) for name in names})


def _reduce(
    rows: DataFrame,
    num_partitions: int,
    read: BlockReader,
    kernel: BlockKernel,
    merge: MergeFunction,
    finish: Callable | None = None,
) -> Any:
    get_results = partial(_apply_kernel, kernel, read)
    while num_partitions > (1 if finish else _MERGE_FAN_IN):
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        rows = _merge_per_partition(rows, get_results, merge).repartitionById(
            num_partitions, spark_partition_id()
        )
        get_results = _unpack_batches
    partials = _merge_per_partition(rows, get_results, merge, finish).collect()
    return (
        reduce(merge, (_unpack_payload(row.payload) for row in partials))
        if partials
        else None
    )


@contextmanager
def _limit_batch_bytes(rows: DataFrame, limit: int | None) -> Iterator[None]:
    """Set the maximum Arrow batch size in bytes for this thread's jobs, unless the session sets its own limit.

    Spark checks the batch size after every row, which costs more than converting the row. Fixed-size rows need no
    byte limit, and passing the maximum 32-bit integer disables the check.
    """
    sc = rows.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_CONFIG_KEY)
    sc.setLocalProperty(
        _BATCH_BYTES_CONFIG_KEY, str(limit) if limit else previous_limit
    )
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_CONFIG_KEY, previous_limit)


def _flat_map(
    rows: DataFrame, read: BlockReader, emit: BatchEmitter, schema: str | StructType
) -> DataFrame:
    ship_package()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        for block in read(batches):
            yield from emit(block)

    return rows.mapInArrow(map_partition, schema)


def _apply_kernel(
    kernel: BlockKernel, read: BlockReader, batches: Iterable[pa.RecordBatch]
) -> Iterator[Any]:
    return map(kernel, read(batches))


def _serialise_block(block: Block) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {
                "payload": pa.array(
                    [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)], pa.binary()
                )
            }
        )
    ]


def _deserialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch.column("payload")
    )


def _coalesce_blocks(blocks: Iterator[Block], rows: int) -> Iterator[Block]:
    for first in blocks:
        buffer = [first]
        while sum(len(buffered.x) for buffered in buffer) < rows and (
            block := next(blocks, None)
        ):
            buffer.append(block)
        fields = {
            name: [getattr(buffered, name) for buffered in buffer]
            for name in vars(first)
        }
        yield (
            Block(**{name: np.concatenate(arrays) for name, arrays in fields.items()})
            if buffer[1:]
            else first
        )


def _batches_to_blocks(
    names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[Block]:
    buffer, num_rows = [], 0
    for batch in batches:
        if chunks := _split_by_record_count(batch):
            yield from (
                _table_to_block(pa.Table.from_batches([chunk]), names)
                for chunk in chunks
            )
            continue
        buffer.append(batch)
        num_rows += batch.num_rows
        if (
            num_rows + batch.num_rows > _BLOCK_ROWS
            or sum(buffered.nbytes for buffered in buffer) > _BLOCK_BYTES
        ):
            yield _table_to_block(pa.Table.from_batches(buffer), names)
            buffer, num_rows = [], 0
    if num_rows:
        yield _table_to_block(pa.Table.from_batches(buffer), names)


def _split_by_record_count(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into chunks of at most ``_BLOCK_RECORDS`` nested records, plus those of one extra row.

    A kernel's memory usage scales with the nested record count, which the row count does not reflect. Return an
    empty list if the batch has no list-of-struct columns.
    """
    nested_cols = [
        col
        for col in batch.columns
        if pa.types.is_list(col.type) and pa.types.is_struct(col.type.value_type)
    ]
    if not nested_cols:
        return []
    record_counts = sum(
        col.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        for col in nested_cols
    )
    starts = np.flatnonzero(
        np.diff((record_counts.cumsum() - record_counts) // _BLOCK_RECORDS, prepend=-1)
    )
    return [
        batch.take(np.arange(start, end))
        for start, end in pairwise([*starts, len(record_counts)])
    ]


def _pack_payload(value: Any) -> pa.RecordBatch:
    raw = cloudpickle.dumps(value)
    payload = len(raw).to_bytes(8, "little") + pa.compress(raw, "lz4", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([payload], pa.binary())], ["payload"])


def _unpack_payload(payload: bytes | pa.Buffer) -> Any:
    view = memoryview(payload)
    return pickle.loads(
        pa.decompress(view[8:], int.from_bytes(view[:8], "little"), "lz4")
    )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        _unpack_payload(payload.as_buffer())
        for batch in batches
        for payload in batch.column("payload")
    )


def _merge_per_partition(
    df: DataFrame,
    get_results: Callable[[Iterator], Iterator],
    merge: MergeFunction,
    finish: Callable | None = None,
) -> DataFrame:
    """Merge the results within each partition, producing at most one row per partition."""
    ship_package()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        results = get_results(batches)
        for first in results:
            total = reduce(merge, results, first)
            yield _pack_payload(finish(total) if finish else total)

    return df.mapInArrow(merge_partition, _PAYLOAD_SCHEMA)


@cache
def _freeze_imports() -> None:
    """Exclude existing objects, including imported modules, from garbage collection.

    Workers run the collector after every task, and scanning all imported modules takes longer than the pass itself.
    """
    gc.freeze()
