"""Expressions for mapping, replacing and binning values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallywick.functions.columns import ColumnOrName, as_column


class Band(NamedTuple):
    """A labelled bin for values below ``upper`` (inclusive if ``closed``) that match no earlier band."""

    label: Any
    upper: float
    closed: bool = False


def map_values(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match. Nulls and values missing from ``mapping`` become ``default``."""
    value = as_column(column)
    mapped = when(value.isNull(), default)
    for old, new in mapping.items():
        mapped = mapped.when(value == old, new)
    return mapped.otherwise(default)


def replace_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace values by exact match, leaving the rest unchanged. Map a sentinel to ``None`` to make it null."""
    return map_values(column, mapping, default=as_column(column))


def band_label(
    column: ColumnOrName, bands: Sequence[Band], overflow_label: Any
) -> Column:
    """Return the label of the first match in the ascending ``bands``, or ``overflow_label``. Nulls are preserved."""
    value = as_column(column)
    label = when(value.isNull(), None)
    for band in bands:
        label = label.when(
            value <= band.upper if band.closed else value < band.upper, band.label
        )
    return label.otherwise(overflow_label)
