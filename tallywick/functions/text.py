"""Expressions for cleaning, tokenising and parsing text."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    hour,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from tallywick.functions.columns import ColumnOrName, as_column
from tallywick.functions.numeric import finite

_WHITE_SPACE = r"\p{IsWhite_Space}"
_PLAIN_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DECIMAL = r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_INFINITY = r"(?i)^[+-]?inf(?:inity)?\z"
_DATE_AND_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def strip(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(
        as_column(column),
        rf"^{_WHITE_SPACE}+|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z",
        "",
    )


def clean_text(
    column: ColumnOrName, replacements: Mapping[str, str] | None = None
) -> Column:
    """Trim and lowercase the text, then apply the substring ``replacements`` in order."""
    text = lower(strip(column))
    for old, new in (replacements or {}).items():
        text = replace(text, lit(old), lit(new))
    return text


def words(column: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace. Returns an empty array for null or blank text."""
    return regexp_extract_all(
        coalesce(as_column(column), lit("")), lit(f"[^{_WHITE_SPACE}]+"), 0
    )


def keyword_category(
    column: ColumnOrName,
    rules: Mapping[str, Sequence[str]],
    default: str,
    whole_words: bool = False,
) -> Column:
    """Return the first category in ``rules`` with a keyword found in the lowercased text. Nulls are preserved.

    Keywords match as substrings unless ``whole_words`` is set.
    """
    text = lower(as_column(column))

    def contains_any(keywords: Sequence[str]) -> Column:
        if whole_words:
            return text.rlike(rf"\b(?:{'|'.join(map(re.escape, keywords))})\b")
        return reduce(or_, [contains(text, lit(keyword)) for keyword in keywords])

    category = when(text.isNull(), None)
    for name, keywords in rules.items():
        category = category.when(contains_any(keywords), name)
    return category.otherwise(default)


def parse_number(column: ColumnOrName) -> Column:
    """Parse digits with an optional sign and fractional part as a double. Returns null for any other text."""
    text = as_column(column)
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def hour_of_day(column: ColumnOrName) -> Column:
    """Extract the hour from a ``yyyy-MM-dd HH:mm:ss`` timestamp, or null if invalid. No time zone is applied."""
    text = as_column(column)
    return when(text.rlike(_DATE_AND_TIME), hour(text.try_cast("timestamp_ntz")))


def parse_double(column: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent and ASCII padding, or an unpadded 'inf' or 'infinity'.

    Returns null for any other text, such as 'NaN', '1,000' or '1d', and for numbers that overflow a double.
    """
    text = as_column(column)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL), finite(number)).when(
        text.rlike(_INFINITY), number
    )
