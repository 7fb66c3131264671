"""Skew-aware joins for adding lookup columns and aggregates to large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallywick.functions.columns import (
    ColumnOrName,
    as_column,
    as_columns,
    isin_numbers,
    quoted,
)
from tallywick.session import checkpoint, get_shuffle_partitions

BROADCAST_CONFIG_KEY = "spark.tallywick.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_MAX_HOT_KEYS = 10_000
_VARIABLE_SIZE_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in row-level expressions."""
    return df.agg(aggregate).scalar()


def percent_of_total(df: DataFrame, value: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of its total over ``df``, or null if the total is 0."""
    value = as_column(value)
    return try_divide(100.0 * value, global_aggregate(df, F.sum(value)))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one or a few rows per key. Join key types must match on both sides.

    The lookup is broadcast if its estimated size is within ``spark.tallywick.broadcastBytes``. Otherwise, only the
    lookup rows for hot keys in ``facts`` are broadcast, which avoids shuffling their fact rows, and all other keys
    use a sort-merge join. If the hot-key lookup rows exceed 32 MiB, this falls back to a ``salted_join``.
    Above the broadcast threshold ``facts`` is scanned several times, so persist it if it is expensive to compute.
    """
    _require_matching_key_types(facts, lookup, on)
    lookup = checkpoint(lookup)
    if _estimate_size_bytes(lookup) <= get_broadcast_threshold(facts.sparkSession):
        return join_on(facts, broadcast(lookup), on, how, null_safe)
    facts = _with_key_hash(facts, on)
    lookup = _with_key_hash(lookup, on)
    hot_keys = _find_hot_keys(facts)
    is_hot = isin_numbers("_hash", list(hot_keys))
    if (
        not hot_keys
        or _estimate_size_bytes(lookup.where(is_hot)) > _DEFAULT_BROADCAST_BYTES
    ):
        return _join_with_salts(
            facts, lookup.hint("merge"), hot_keys, on, how, null_safe
        )
    hot_df = join_on(
        facts.where(is_hot), broadcast(lookup.where(is_hot)), on, how, null_safe
    )
    non_hot_df = join_on(
        facts.where(~is_hot), lookup.where(~is_hot).hint("merge"), on, how, null_safe
    )
    return hot_df.drop("_hash").unionByName(non_hot_df.drop("_hash"))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join two tables of any size, salting hot keys to spread their rows across tasks.

    Fact rows with a hot key are salted by source partition ID, and the matching lookup rows are replicated for
    each salt. Detecting hot keys takes an extra scan of the join keys in ``facts``.
    """
    _require_matching_key_types(facts, lookup, on)
    facts = _with_key_hash(facts, on)
    lookup = _with_key_hash(lookup, on)
    return _join_with_salts(facts, lookup, _find_hot_keys(facts), on, how, null_safe)


def _with_key_hash(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", xxhash64(*as_columns(on)))


def _find_hot_keys(facts: DataFrame) -> dict[int, int]:
    """Return salt counts by key hash, for keys with more rows than half an average shuffle partition."""
    n_buckets = 2 * get_shuffle_partitions(facts.sparkSession)
    max_keys = min(n_buckets, _MAX_HOT_KEYS)
    n_rows, top_keys = facts.selectExpr(
        "count(*)", f"approx_top_k(_hash, {max_keys}, {16 * max_keys})"
    ).first()
    return {
        key: math.ceil(count * n_buckets / n_rows)
        for key, count in top_keys
        if count > max(n_rows / n_buckets, 1)
    }


def _join_with_salts(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: dict[int, int],
    on: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    if hot_keys:
        hot_salt_count = expr(
            f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})[_hash]"
        )
        salt_count = when(
            isin_numbers("_hash", list(hot_keys)), hot_salt_count
        ).otherwise(1)
        on = [*on, "_salt"]
        facts = facts.withColumn("_salt", spark_partition_id() % salt_count)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return join_on(facts.drop("_hash"), lookup.drop("_hash"), on, how, null_safe).drop(
        "_salt"
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, treating null keys as their own group.

    Unlike a window function, this does not require shuffling a whole group into one partition.
    """
    agg_df = df.groupBy(as_columns(by)).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    return lookup_join(df, agg_df, by, null_safe=True)


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left join key columns. With ``null_safe``, null keys match each other."""
    key_aliases = {name: f"_key{i}" for i, name in enumerate(on)}
    operator = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"{quoted(name)} {operator} {alias}" for name, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _require_matching_key_types(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> None:
    if facts.select(as_columns(on)).dtypes != lookup.select(as_columns(on)).dtypes:
        raise TypeError(f"the keys {list(on)} must have the same types on both sides")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size as 8 bytes per row and per field, plus the byte length of each variable-size value."""
    variable_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_SIZE_TYPES)
    ]
    lengths_sql = "".join(
        f" + coalesce(octet_length(string({quoted(name)})), 0)"
        for name in variable_columns
    )
    return df.selectExpr(
        f"coalesce(sum({8 * (1 + len(df.columns))}L{lengths_sql}), 0)"
    ).first()[0]
