"""Helpers for building map columns and selecting their entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    get,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallywick.functions.columns import ColumnOrName, as_column


def build_map(keys: ColumnOrName, values: ColumnOrName) -> Column:
    """Zip two arrays into a map, truncating to the shorter. Keep the last value per key and skip null keys."""
    keys, values = as_column(keys), as_column(values)
    pairs = zip_with(
        keys, values, lambda key, value: struct(key.alias("key"), value.alias("value"))
    )
    pairs = F.slice(pairs, 1, least(array_size(keys), array_size(values)))
    indexed_pairs = transform(
        pairs, lambda pair, i: struct(pair["key"].alias("key"), i, pair.alias("pair"))
    )

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_for_key(entry: Column, i: Column) -> Column:
            return entry["key"].isNotNull() & ~entry["key"].eqNullSafe(
                get(entries, i + 1)["key"]
            )

        return F.filter(entries, is_last_for_key)["pair"]

    # Bind the sorted array to a lambda variable to avoid re-sorting it for every entry.
    deduplicated_map = map_from_entries(
        transform(array(sort_array(indexed_pairs)), deduplicate_keys)[0]
    )
    size = array_size(keys)
    is_one_to_one = (array_size(values) == size) & (
        array_size(array_except(keys, array(lit(None)))) == size
    )
    return when(is_one_to_one, map_from_arrays(keys, values)).otherwise(
        deduplicated_map
    )


def filter_entries_above(mapping: ColumnOrName, threshold: float) -> Column:
    """Keep the map entries whose value is strictly greater than ``threshold``."""
    return map_filter(as_column(mapping), lambda _, value: value > threshold)


def top_entries(mapping: ColumnOrName, count: int) -> Column:
    """Return the top ``count`` entries as an array of ``(key, value)``, ordered by value descending, then by key."""
    sorted_entries = sort_array(
        transform(
            map_entries(
                map_filter(as_column(mapping), lambda _, value: value.isNotNull())
            ),
            lambda entry: struct(
                (-entry["value"]).alias("descending"), entry.alias("entry")
            ),
        )
    )
    return F.slice(sorted_entries, 1, count)["entry"]
