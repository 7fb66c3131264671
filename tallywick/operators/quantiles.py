"""Exact quantiles for columns and groups of any size, plus single-pass approximate quantiles.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead uses iterative
histogram refinement for a small number of quantiles, and a distributed cumulative count for many groups.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    sequence,
)
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tallywick.functions.columns import (
    as_column,
    as_columns,
    double_array_literal,
    double_sql,
    number_at,
    quoted,
)
from tallywick.operators.bounded import TooManyRowsError, create_local_dataframe
from tallywick.operators.joins import join_on
from tallywick.operators.ranking import with_running_totals
from tallywick.operators.reshaping import melt_finite

_BINS_PER_OCTAVE = 32
_BINS_PER_BRACKET = 8_192
_BINS_PER_PASS = 400_000
_MAX_BINS = 2_000_000

# The reciprocal of the relative rank error of approximate quantiles.
_SKETCH_ACCURACY = 4_000


@dataclass
class OrderStatistics:
    """The value count of a series and its values at the requested zero-based ranks."""

    count: int
    values: dict[int, float | int] = field(default_factory=dict)


@dataclass
class _Bracket:
    """An interval ``[low, high]`` containing ``count`` values of a series, starting at rank ``start``."""

    series: tuple
    low: float | int
    high: float | int
    start: int
    count: int
    ranks: list[int]

    @classmethod
    def of_bin(
        cls,
        series: tuple,
        ranks: Sequence[int],
        end: int,
        count: int,
        low: float,
        high: float,
    ) -> _Bracket:
        """Build a bracket from the bin ending at rank ``end`` (exclusive), keeping the ``ranks`` that fall in it."""
        return cls(
            series,
            low,
            high,
            end - count,
            count,
            [rank for rank in ranks if end - count <= rank < end],
        )

    def take_known(self) -> dict[int, float | int]:
        """Remove the target ranks that resolve to the lower or upper bound, and return their values by rank."""
        endpoints = {self.start: self.low, self.start + self.count - 1: self.high}
        resolved = {
            rank: endpoints.get(rank, self.low)
            for rank in self.ranks
            if rank in endpoints or self.low == self.high
        }
        self.ranks = [rank for rank in self.ranks if rank not in resolved]
        return resolved


def compute_order_statistics(
    cells: DataFrame,
    series_cols: Sequence[str],
    get_ranks: Callable[[tuple, int], Iterable[int]],
) -> dict[tuple, OrderStatistics]:
    """Find the finite ``value`` at each rank in ``get_ranks(key, count)``, for a limited number of series.

    The first pass builds a log-scale histogram. Each later pass subdivides only the bins containing a target rank,
    until that rank falls on a bin boundary. Only bin counts are shuffled. A trillion rows take about four passes,
    and low-cardinality columns take one.
    """
    stats, brackets = {}, []
    for key, (counts, lows, highs) in _build_coarse_histograms(
        cells, series_cols
    ).items():
        ends = counts.cumsum()
        stats[key] = OrderStatistics(int(ends[-1]))
        ranks = sorted(set(get_ranks(key, stats[key].count)))
        for i in np.unique(np.searchsorted(ends, ranks, side="right")):
            brackets.append(
                _Bracket.of_bin(
                    key,
                    ranks,
                    int(ends[i]),
                    int(counts[i]),
                    lows[i].item(),
                    highs[i].item(),
                )
            )
    while True:
        for bracket in brackets:
            stats[bracket.series].values.update(bracket.take_known())
        brackets = [bracket for bracket in brackets if bracket.ranks]
        if not brackets:
            return stats
        brackets = _refine_brackets(cells, series_cols, brackets)


def _aggregate_bins(
    cells: DataFrame, keys: Sequence[str], *bin_exprs: str
) -> DataFrame:
    """Compute the count, minimum and maximum per key and bin. The SQL expressions ``bin_exprs`` identify the bin."""
    summary_df = cells.groupBy(*as_columns(keys), *map(expr, bin_exprs)).agg(
        F.count("*").alias("_count"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    return summary_df.select(*as_columns(keys), "_count", "_min", "_max")


def _build_coarse_histograms(
    cells: DataFrame, series_cols: Sequence[str]
) -> dict[tuple, list[np.ndarray]]:
    """Return the counts, minima and maxima of the log-scale bins of each series, in ascending value order."""
    bin_expr = (
        f"2 * floor(log2(abs(double(value))) * {_BINS_PER_OCTAVE}) + int(value > 0)"
    )
    table = _aggregate_bins(cells, series_cols, bin_expr).limit(_MAX_BINS + 1).toArrow()
    if table.num_rows > _MAX_BINS:
        raise TooManyRowsError(
            "too many series for order statistics; use grouped_quantiles"
        )
    table = table.sort_by("_min")
    indices_by_series = defaultdict(list)
    for index, key in enumerate(
        zip(*(table[name].to_pylist() for name in series_cols))
    ):
        indices_by_series[key].append(index)
    columns = [table[name].to_numpy() for name in ("_count", "_min", "_max")]
    return {
        key: [column[indices] for column in columns]
        for key, indices in indices_by_series.items()
    }


def _refine_brackets(
    cells: DataFrame, series_cols: Sequence[str], brackets: Sequence[_Bracket]
) -> list[_Bracket]:
    """Subdivide each bracket into equal-width bins and collect those containing a target rank.

    Brackets with few values get one bin per distinct value.
    """
    num_bins = max(16, min(_BINS_PER_PASS // len(brackets), _BINS_PER_BRACKET))
    value_type = cells.schema["value"].dataType
    field_types = {
        "_bracket": IntegerType(),
        "_low": value_type,
        "_high": value_type,
        "_few": BooleanType(),
    }
    bounds_df = create_local_dataframe(
        cells.sparkSession,
        [
            (*bracket.series, i, bracket.low, bracket.high, bracket.count <= num_bins)
            for i, bracket in enumerate(brackets)
        ],
        StructType(
            [cells.schema[name] for name in series_cols]
            + [StructField(*item) for item in field_types.items()]
        ),
    )
    null_safe = any(None in bracket.series for bracket in brackets)
    in_range_df = join_on(
        cells, broadcast(bounds_df), series_cols, "inner", null_safe
    ).where("value BETWEEN _low AND _high")
    bin_expr = f"if(_few, 0, floor((value - _low) / (_high - _low) * {num_bins}))"
    bins_df = _aggregate_bins(
        in_range_df, ["_bracket"], "if(_few, value, NULL)", bin_expr
    )

    offsets_json = json.dumps(
        [[rank - bracket.start for rank in bracket.ranks] for bracket in brackets]
    )
    offsets = get(from_json(lit(offsets_json), "array<array<bigint>>"), "_bracket")
    cumulative_df = bins_df.withColumn(
        "_end", F.sum("_count").over(Window.partitionBy("_bracket").orderBy("_min"))
    )
    has_target_rank = exists(
        offsets,
        lambda offset: (offset >= expr("_end - _count")) & (offset < col("_end")),
    )
    return [
        _Bracket.of_bin(
            brackets[i].series,
            brackets[i].ranks,
            brackets[i].start + end,
            count,
            low,
            high,
        )
        for i, count, low, high, end in cumulative_df.where(has_target_rank).collect()
    ]


def _position(probability: float, count: int) -> Fraction:
    return Fraction(probability).limit_denominator(10**9) * (count - 1)


def _interpolate(stats: OrderStatistics, probability: float) -> float:
    position = _position(probability, stats.count)
    lower = stats.values[math.floor(position)]
    upper = stats.values[math.ceil(position)]
    return lower + (upper - lower) * float(position % 1)


def quantiles_by_group(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> dict[tuple, np.ndarray]:
    """Compute ``quantiles`` for a small number of groups in shared passes. Missing groups default to NaN."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("probabilities must lie in [0, 1]")

    def get_adjacent_ranks(_: tuple, count: int) -> list[int]:
        return [
            round_fn(_position(p, count))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    result = defaultdict(lambda: np.full((len(probabilities), len(columns)), np.nan))
    if columns:
        stats_by_series = compute_order_statistics(
            melt_finite(df, columns, by), [*by, "feature"], get_adjacent_ranks
        )
        for (*group, feature), stats in stats_by_series.items():
            result[tuple(group)][:, feature] = [
                _interpolate(stats, p) for p in probabilities
            ]
    return result


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> np.ndarray:
    """Return linearly interpolated quantiles of the finite values, with shape ``(len(probabilities), len(columns))``.

    Columns with no finite values yield NaN. ``exact=False`` takes one pass, with a rank error of at most 1/4,000.
    """
    if exact:
        return quantiles_by_group(df, columns, probabilities, ())[()]
    result = np.full((len(probabilities), len(columns)), np.nan)
    for feature, values in (
        melt_finite(df, columns)
        .groupBy("feature")
        .agg(approx_quantiles_agg("value", probabilities))
        .collect()
    ):
        result[:, feature] = values
    return result


def quantiles_of_subsets(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    bitmask_col: str,
    num_subsets: int,
) -> np.ndarray:
    """Compute exact ``quantiles`` for many overlapping subsets. Bit ``i`` of ``bitmask_col`` marks subset ``i``.

    The quantile of a large pseudo-random subset is close to the global quantile. Values below a narrow band around
    the global quantile are only counted, and only values in the band are replicated per subset. The band is widened
    until it contains every target rank, so the result is exact for arbitrary subsets.
    """
    cells = melt_finite(df, columns, [bitmask_col]).withColumn(
        "which", explode(lit(list(range(len(probabilities)))))
    )
    cells = cells.withColumn("series", col("which") * len(columns) + col("feature"))
    counts_agg = expr(
        f"array({', '.join(f'sum(getbit({quoted(bitmask_col)}, {i}))' for i in range(num_subsets))})"
    )
    margin = 2 / math.sqrt(max(df.count(), 1)) + 2 / _SKETCH_ACCURACY
    while True:
        band_probs = [
            min(max(p + sign * margin, 0), 1) for sign in (-1, 1) for p in probabilities
        ]
        low, high = (
            number_at(edges, "series")
            for edges in quantiles(df, columns, band_probs, exact=False).reshape(2, -1)
        )
        zoned_df = cells.withColumn(
            "zone",
            (col("value") >= low).cast("int") + (col("value") > high).cast("int"),
        )
        counts = np.zeros(
            (3, len(probabilities) * len(columns), num_subsets), dtype=np.int64
        )
        for zone, series, subset_counts in (
            zoned_df.groupBy("zone", "series").agg(counts_agg).collect()
        ):
            counts[zone, series] = subset_counts
        positions = {
            key: _position(probabilities[key[0] // len(columns)], int(count))
            - int(counts[0][key])
            for key, count in np.ndenumerate(counts.sum(axis=0))
            if count
        }
        if all(
            0 <= position <= counts[1][key] - 1 for key, position in positions.items()
        ):
            break
        margin *= 8

    exploded_df = zoned_df.where("zone = 1").withColumn(
        "subset", explode(sequence(lit(0), lit(num_subsets - 1)))
    )
    members_df = exploded_df.where(f"getbit({quoted(bitmask_col)}, subset) = 1")
    ranks = {
        key: [math.floor(position), math.ceil(position)]
        for key, position in positions.items()
    }
    result = np.full(counts.shape[1:], np.nan)
    for key, stats in compute_order_statistics(
        members_df, ["series", "subset"], lambda key, _: ranks[key]
    ).items():
        lower, upper = (stats.values[rank] for rank in ranks[key])
        result[key] = lower + (upper - lower) * float(positions[key] % 1)
    return result.T.reshape(num_subsets, len(probabilities), len(columns))


def approx_quantiles_agg(column: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate expression that returns an array of approximate quantiles."""
    return percentile_approx(
        as_column(column), double_array_literal(probabilities), _SKETCH_ACCURACY
    )


def grouped_quantiles(
    counts_df: DataFrame, column: str, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, given each distinct value and its ``count``.

    Returns one row per group, with its value count ``n`` and one column per named probability.
    """
    cumulative_df = with_running_totals(
        counts_df, [column], {"count": col("count")}, by
    ).withColumn("_value", as_column(column))

    def build_value_sql(rank: str) -> str:
        return f"double(max(if({rank} >= count_before AND {rank} < count_before + count, _value, NULL)))"

    def build_quantile_agg(probability: float) -> Column:
        position = f"({double_sql(probability)} * (count_total - 1))"
        lower = build_value_sql(f"floor({position})")
        upper = build_value_sql(f"ceil({position})")
        return expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    return cumulative_df.groupBy(as_columns(by)).agg(
        F.max("count_total").alias("n"),
        *[build_quantile_agg(p).alias(name) for name, p in probabilities.items()],
    )
