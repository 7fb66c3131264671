"""Select columns by type and unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, posexplode, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tallywick.functions.columns import as_columns, quoted
from tallywick.functions.numeric import all_finite

_TYPES_BY_KIND = {
    "numeric": NumericType,
    "floating": (DoubleType, FloatType),
    "text": StringType,
}


def columns_of_kind(
    df: DataFrame, kind: Literal["numeric", "floating", "text"]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
    ]


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, ``feature`` (the index in ``columns``) and ``value``.

    In long format, a per-column statistic needs one small aggregate instead of one expression per column.
    """
    values_sql = ", ".join(f"cast({quoted(name)} AS {as_type})" for name in columns)
    return df.select(
        *as_columns(keep),
        posexplode(expr(f"array({values_sql})")).alias("feature", "value"),
    )


def melt_finite(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``melt`` without the cells that are null, NaN or infinite."""
    return melt(df, columns, keep).where(all_finite(["value"]))


def stack_variants(
    df: DataFrame, variants: Mapping[str | int, Column], key_col: str, value_col: str
) -> DataFrame:
    """Replicate each row per variant (e.g. a model), with its key in ``key_col`` and its value in ``value_col``."""
    entries = [
        struct(lit(key).alias(key_col), column.alias(value_col))
        for key, column in variants.items()
    ]
    return df.select("*", inline(array(entries)))
