"""Ranking, running totals and top-k operators that never sort a whole table or group in one task.

Every ``order_by`` is a list of expressions sorted ascending, nulls first. Negate a number to sort descending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    from_json,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType

from tallywick.functions.columns import (
    ColumnOrName,
    as_column,
    as_columns,
    holds,
    isin_numbers,
    sort_key,
)
from tallywick.operators.bounded import create_local_dataframe
from tallywick.operators.joins import global_aggregate
from tallywick.session import checkpoint, get_shuffle_partitions

_RANGES_PER_TASK = 8
_MAX_RANGES = 30_000
_MIN_RANGE_SIZE = 500
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_first(
    df: DataFrame, order_by: Sequence[ColumnOrName], among: Column | None = None
) -> Column:
    """Flag the first row of ``df`` in sort order, optionally considering only rows that match ``among``."""
    key = sort_key(order_by) if among is None else when(among, sort_key(order_by))
    return holds(key == global_aggregate(df, F.min(key)))


def top_k_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, among: Column
) -> Column:
    """Return a rank from 1 to ``k`` for the top rows of ``df`` that match ``among``, and null for all other rows."""
    key = when(among, sort_key(order_by))
    top_keys_df = df.where(among).select(key.alias("key")).orderBy("key").limit(k)
    rank = array_position(
        global_aggregate(top_keys_df, sort_array(collect_list("key"))), key
    )
    return when(rank > 0, rank.cast("int"))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1. Each task emits only its local top ``k``."""
    entry = struct(
        sort_key(order_by).alias("key"), struct(*as_columns(df.columns)).alias("row")
    )
    entries_df = (
        df.orderBy(as_columns(order_by))
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return entries_df.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias(rank_col), "col.*"
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int = 1,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(as_columns(by)).orderBy(as_columns(order_by))
    )
    return df.withColumn(rank_col, row_number).where(as_column(rank_col) <= k)


def second_largest(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``second_largest`` distinct value of each group with non-null values, or null if it has only one."""
    distinct_df = (
        df.where(as_column(column).isNotNull())
        .select(as_columns([*by, column]))
        .distinct()
    )
    order_by = [-as_column(column)]
    top_two_df = (
        top_k_per_group(distinct_df, by, order_by, 2)
        if by
        else top_k(distinct_df, order_by, 2)
    )
    second_value = F.max(when(col("place") == 2, as_column(column)))
    return top_two_df.groupBy(as_columns(by)).agg(second_value.alias("second_largest"))


def with_competition_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Add ``rank_col``: one plus the number of rows in the group that sort strictly earlier, so ties share a rank.

    ``size`` names an optional column for the group's row count. The input is scanned several times, so it is
    checkpointed. Set ``rescan`` to skip the checkpoint when the input is read directly from files.
    """
    input_df = df if rescan else checkpoint(df)
    cumulative_df = _with_prefix_sums(
        input_df,
        order_by,
        by,
        {"_rows": lit(1)},
        lambda _, window: F.rank().over(window) - 1,
    )
    output_cols = {
        rank_col: col("_rows_before") + 1,
        **({size: col("_rows_total")} if size else {}),
    }
    return cumulative_df.withColumns(output_cols).drop("_rows_before", "_rows_total")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each integer expression in ``counts``.

    ``<name>_before`` sums the group's preceding rows, and ``<name>_total`` sums the whole group. Rows with equal
    sort keys within a group must be pre-aggregated into one row.
    """

    def sum_preceding(count_col: str, window: WindowSpec) -> Column:
        return F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(count_col)

    return _with_prefix_sums(checkpoint(df), order_by, by, counts, sum_preceding)


def _with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    counts: Mapping[str, Column],
    sum_preceding: Callable[[str, WindowSpec], Column],
) -> DataFrame:
    """Add prefix sums and group totals of ``counts``. ``sum_preceding`` computes the prefix sum within a window.

    Rows are range-partitioned on sampled sort keys, with one window partition per range. Offsets from preceding
    ranges are then joined in from a table with at most two rows per range. Rows equal to a sampled key form a
    range of ties. They need no sorting and are salted across all tasks, which avoids skew from hot keys.
    """
    count_cols = {
        f"_count{i}": count.cast("bigint") for i, count in enumerate(counts.values())
    }
    order_cols = {f"_order{i}": column for i, column in enumerate(as_columns(order_by))}
    group_hash = xxhash64(lit(0), *as_columns(by), *map(isnull, as_columns(by)))
    keyed_df = df.withColumns(
        {
            "_sort_key": sort_key([*by, *order_by]),
            "_group": group_hash,
            **count_cols,
            **order_cols,
        }
    )
    keyed_df = keyed_df.withColumn(
        "_sort_key",
        col("_sort_key").cast(keyed_df.schema["_sort_key"].dataType.toNullable()),
    )
    bounds, depth, boundary_groups = _sample_bounds(keyed_df)
    ranged_df = _with_range_id(keyed_df, bounds, depth)
    offsets_df = _compute_range_offsets(
        ranged_df.where(isin_numbers("_group", boundary_groups)), list(count_cols)
    )

    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = pmod(
        xxhash64("_group", *as_columns(hashable_cols)),
        lit(get_shuffle_partitions(df.sparkSession)),
    )
    ranged_df = ranged_df.withColumn("_salt", when(expr("_range % 2 = 1"), salt))
    window = Window.partitionBy("_range", "_salt", *as_columns(by)).orderBy(*order_cols)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols, output_cols = {}, []
    for name, count_col in zip(counts, count_cols):
        window_cols |= {
            f"{count_col}_earlier": sum_preceding(count_col, window),
            f"{count_col}_range": F.sum(count_col).over(full_window),
        }
        output_cols.append(
            expr(f"{count_col}_earlier + coalesce({count_col}_before, 0)").alias(
                f"{name}_before"
            )
        )
        output_cols.append(
            expr(f"coalesce({count_col}_total, {count_col}_range)").alias(
                f"{name}_total"
            )
        )
    joined_df = ranged_df.withColumns(window_cols).join(
        broadcast(offsets_df), ["_range", "_group"], "left"
    )
    return joined_df.select(*as_columns(df.columns), *output_cols)


def _sample_bounds(keyed_df: DataFrame) -> tuple[Column, int, list[int]]:
    """Return a sorted array literal of sampled keys, its binary search depth, and the group hashes of those keys."""
    row_count = max(keyed_df.count(), 1)
    target_size = min(
        _RANGES_PER_TASK * get_shuffle_partitions(keyed_df.sparkSession),
        _MAX_RANGES,
        8 + row_count // _MIN_RANGE_SIZE,
    )
    sample_df = keyed_df.sample(min(1.0, target_size / row_count), seed=0)
    keys_agg = to_json(sort_array(collect_set("_sort_key")), _LOSSLESS_JSON_OPTIONS)
    keys_json, sample_size, groups = sample_df.agg(
        keys_agg, F.count("*"), collect_set("_group")
    ).first()
    bounds = from_json(
        lit(keys_json),
        ArrayType(keyed_df.schema["_sort_key"].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )
    return bounds, sample_size.bit_length(), groups


def _with_range_id(df: DataFrame, bounds: Column, depth: int) -> DataFrame:
    """Add a ``_range`` ID by binary search: even for keys between bounds, odd for keys equal to a bound."""
    df = df.withColumns({"_bounds": bounds, "_range": lit(0)})
    for step in (1 << level for level in reversed(range(depth))):
        exceeds_bound = f"_sort_key > get(_bounds, _range + {step - 1})"
        df = df.withColumn(
            "_range", expr(f"if({exceeds_bound}, _range | {step}, _range)")
        )
    equals_bound = "_sort_key <=> get(_bounds, _range)"
    return df.withColumn("_range", expr(f"2 * _range + int({equals_bound})")).drop(
        "_bounds", "_sort_key"
    )


def _compute_range_offsets(
    ranged_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Compute each range's offset (the sum of preceding ranges) and group total, for groups containing a bound."""
    # Only the first and last group of a range can span other ranges, which bounds the size of this collect.
    partial_sums = sorted(
        ranged_df.groupBy("_group", "_range").sum(*count_cols).collect()
    )
    offsets = []
    for _, rows in groupby(partial_sums, key=lambda row: row[0]):
        keys, range_sums = np.hsplit(np.array(list(rows), dtype=np.int64), [2])
        total = np.broadcast_to(range_sums.sum(axis=0), range_sums.shape)
        offsets += np.hstack(
            [keys, range_sums.cumsum(axis=0) - range_sums, total]
        ).tolist()
    sums_ddl = ", ".join(
        f"{count_col}_{suffix} bigint"
        for suffix in ("before", "total")
        for count_col in count_cols
    )
    return create_local_dataframe(
        ranged_df.sparkSession, offsets, f"_group bigint, _range int, {sums_ddl}"
    )
