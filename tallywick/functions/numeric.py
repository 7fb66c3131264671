"""Numeric expressions with explicit handling of zeros, nulls, NaN and rounding."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    exp,
    expr,
    greatest,
    least,
    lit,
    negative,
    nullif,
    rint,
    try_divide,
    when,
)

from tallywick.functions.columns import (
    ColumnOrName,
    as_column,
    double_sql,
    holds,
    quoted,
)

CENTS_TYPE = "decimal(38,0)"

# Numerator and denominator coefficients, highest power first, of the three rational approximations
# to the normal quantile in Wichura, "Algorithm AS 241" (1988).
_QUANTILE_CENTRE = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_QUANTILE_TAIL = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_QUANTILE_FAR_TAIL = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def is_finite(column: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return holds(F.abs(as_column(column).cast("double")) < math.inf)


def all_finite(names: Iterable[str]) -> Column:
    """Build a filter requiring all named columns to be finite, in a form that supports predicate pushdown."""
    max_double = double_sql(sys.float_info.max)
    return expr(
        " AND ".join(
            f"{quoted(name)} BETWEEN -{max_double} AND {max_double}" for name in names
        )
        or "true"
    )


def is_valid_vector(name: str, size: int) -> Column:
    """Build a filter for arrays of exactly ``size`` finite numbers."""
    vector = quoted(name)
    # A null element makes the array_contains check for -inf return null, and NaN sorts above infinity.
    return expr(
        f"array_size({vector}) = {size} AND NOT array_contains({vector}, float('-inf')) "
        f"AND array_max({vector}) < float('inf')"
    )


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return when(is_finite(value), value)


def safe_divide(
    dividend: ColumnOrName,
    divisor: ColumnOrName,
    on_zero: float | None = None,
    whole: bool = False,
) -> Column:
    """Divide two columns, returning ``on_zero`` for a zero divisor. Set ``whole`` for truncating integer division."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    if whole:
        quotient = call_function("div", dividend, nullif(divisor, lit(0)))
    else:
        quotient = try_divide(dividend, divisor)
    return (
        quotient if on_zero is None else when(divisor == 0, on_zero).otherwise(quotient)
    )


def round_half_even(column: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer (ties to even) and scale back."""
    factor = 10.0**decimals
    return rint(as_column(column) * factor) / factor


def cents(column: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a decimal, so that sums are exact and independent of row order.

    Half cents round away from zero, based on the decimal representation. Returns null unless the amount is below 1e33.
    """
    amount = as_column(column)
    rounded_cents = rint(amount * 100)
    # Casting the amount to decimal is slow, and only needed for very large amounts or those near a half-cent tie.
    use_fast_path = (F.abs(amount) < 1e9) & (F.abs(amount * 100 - rounded_cents) < 0.49)
    exact_cents = finite(amount).try_cast("decimal(35,2)") * lit(100).cast(
        "decimal(3,0)"
    )
    return when(use_fast_path, rounded_cents.cast("bigint").cast(CENTS_TYPE)).otherwise(
        exact_cents.cast(CENTS_TYPE)
    )


def clamp(column: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to ``[lower, upper]``. Nulls are preserved."""
    value = as_column(column)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def clamped_mean(column: ColumnOrName) -> Column:
    """Compute the mean, clamped to ``[min, max]`` so that rounding never puts identical values above their mean."""
    value = as_column(column)
    return least(greatest(avg(value), F.min(value)), F.max(value))


def sigmoid(logit: ColumnOrName) -> Column:
    """Apply the logistic function. Returns exactly 0, never NaN, if the exponential overflows."""
    return 1.0 / (1.0 + exp(negative(as_column(logit))))


def normal_quantile(name: str) -> Column:
    """Compute the standard normal quantile (inverse CDF) for a column of probabilities strictly between 0 and 1."""
    p = quoted(name)
    offset = f"({p} - 0.5D)"
    tail_distance = f"sqrt(-ln(least({p}, 1D - {p})))"
    is_central = f"abs({offset}) <= 0.425D"
    region = f"if({is_central}, 0, if({tail_distance} <= 5D, 1, 2))"
    x = f"if({is_central}, 0.180625D - {offset} * {offset}, {tail_distance} - if({tail_distance} <= 5D, 1.6D, 5D))"

    # A single polynomial with per-region coefficient lookups keeps the generated code small enough to compile.
    def build_polynomial(coeffs_by_region: Sequence[Sequence[float]]) -> str:
        terms = [
            f"get(array({', '.join(map(double_sql, coeffs))}), {region})"
            for coeffs in zip(*coeffs_by_region)
        ]
        return reduce(lambda acc, term: f"({acc} * {x} + {term})", terms)

    numerator, denominator = map(
        build_polynomial, zip(_QUANTILE_CENTRE, _QUANTILE_TAIL, _QUANTILE_FAR_TAIL)
    )
    return expr(
        f"if({is_central}, {offset}, sign({offset})) * {numerator} / {denominator}"
    )
