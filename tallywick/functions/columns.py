"""Helpers for column references and literals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, get, lit, struct

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return expr(quoted(column)) if isinstance(column, str) else column


def as_columns(columns: Iterable[ColumnOrName]) -> list[Column]:
    return [as_column(column) for column in columns]


def columns_to_double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def double_sql(value: float | None) -> str:
    """Format a double as SQL without losing precision. ``None`` and NaN (undefined statistics) become null."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    return f"double('{float(value)!r}')"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles."""
    return expr(f"cast(array({', '.join(map(double_sql, values))}) AS array<double>)")


def number_at(values: Iterable[float | None], index: ColumnOrName) -> Column:
    """Look up ``values[index]`` in a literal double array, e.g. a fitted statistic for the row's feature."""
    return get(double_array_literal(values), as_column(index))


def text_at(values: Iterable[str], index: ColumnOrName) -> Column:
    """Look up ``values[index]`` in a literal string array, e.g. the name of the row's feature."""
    return get(lit(list(values)), as_column(index))


def sort_key(order_by: Iterable[ColumnOrName]) -> Column:
    """Build a composite sort key from ``order_by`` (ascending, nulls first). Negate a number to sort descending."""
    return struct(
        *[as_column(column).alias(f"k{i}") for i, column in enumerate(order_by)]
    )


def isin_numbers(name: str, numbers: Sequence[int]) -> Column:
    """Build an ``isin`` filter without one JVM call per value, for lists of thousands of integers."""
    return expr(
        f"{quoted(name)} IN ({', '.join(f'{number}L' for number in numbers)})"
        if numbers
        else "false"
    )


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))
