"""Deduplication, upserts and key integrity checks for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tallywick.functions.columns import ColumnOrName, as_column, as_columns, sort_key


def get_latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[str],
) -> DataFrame:
    """Return the ``values`` columns of the latest row for each key, as ordered by ``order_by``."""
    latest = max_by(struct(*as_columns(values)), sort_key(order_by)).alias("_last")
    return df.groupBy(as_columns(key)).agg(latest).select(*as_columns(key), "_last.*")


def update_by_key(target_df: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Overwrite target columns from ``values``, which must have one row per key. Unmatched rows get nulls in them."""
    update_columns = [name for name in values.columns if name != key]
    return (
        target_df.drop(*update_columns)
        .join(values, key, "left")
        .select(as_columns(target_df.columns))
    )


def upsert(target_df: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update existing keys and insert new ones from ``updates``, which must have one row per key.

    Columns missing from ``updates`` keep their existing values.
    """
    update_columns = [name for name in updates.columns if name != key]
    merged_df = target_df.join(
        updates.select(
            as_column(key), struct(*as_columns(update_columns)).alias("_update")
        ),
        key,
        "full",
    )
    update = col("_update")
    merged_df = merged_df.withColumns(
        {
            name: when(update.isNotNull(), update[name]).otherwise(as_column(name))
            for name in update_columns
        }
    )
    return merged_df.select(as_columns(target_df.columns))


def merge_sum(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Union two DataFrames with the same columns and sum the non-key columns by key."""
    sums = [
        F.sum(as_column(name)).alias(name) for name in left.columns if name not in key
    ]
    return left.unionByName(right).groupBy(as_columns(key)).agg(*sums)


def _count_by_key(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(as_column(column).alias("key_value")).agg(
        count("*").alias("row_count")
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the ``key_value`` and ``row_count`` of each duplicate primary key."""
    return _count_by_key(df, column).where("row_count > 1")


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the ``key_value`` and ``row_count`` of each non-null foreign key missing from the parent table."""
    parent_keys = parent.select(as_column(parent_column).alias("key_value")).distinct()
    return (
        _count_by_key(child, column)
        .where("key_value IS NOT NULL")
        .join(parent_keys, "key_value", "left_anti")
    )
