"""Exact-size holdout splits and folds that are independent of row order and file layout.

Rows are ordered by a hash of their key and split at exact ranks. The boundary keys are computed first, so split
assignment is a comparison with literals and the rows themselves are never shuffled. High-cardinality labels fall
back to shuffle-based ranking, which gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from tallywick.functions.columns import as_column, as_columns, text_at
from tallywick.operators.bounded import (
    TooManyRowsError,
    collect_bounded,
    create_local_dataframe,
)
from tallywick.operators.quantiles import compute_order_statistics
from tallywick.operators.ranking import with_competition_rank

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
_FEW_CLASSES = 32


@dataclass(frozen=True)
class SplitSpec:
    """A specification for dividing rows into contiguous splits by ``order``, an integer that is unique per row.

    ``ends(n)`` returns the cumulative split sizes for ``n`` rows, excluding the last split. If ``stratified`` is
    set, each class is split separately.
    """

    order: Column
    ends: Callable[[int], Sequence[int]]
    stratified: bool = False


def random_order(key: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudo-random sort key. Distinct values of a single ``bigint`` key never collide."""
    return xxhash64(lit(seed), *as_columns(key))


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError("a share must lie in [0, 1]")
    return Fraction(share).limit_denominator(10**6)


def fraction_split(
    order: Column,
    share: float,
    stratified: bool = False,
    rounding: Callable = math.ceil,
) -> SplitSpec:
    """Build a spec that assigns the first ``share`` of the rows to split 0 and the rest to split 1."""
    return SplitSpec(order, lambda n: [rounding(n * _to_fraction(share))], stratified)


def holdout(
    key: Sequence[str], share: float, stratified: bool = False, seed: int = SEED
) -> SplitSpec:
    """Build a spec that assigns a pseudo-random ``share`` of the rows, rounded up, to split 0."""
    # The order statistic search converges fastest near zero, so shift the hashes to put the expected boundary there.
    expected_boundary = int((_to_fraction(share) - Fraction(1, 2)) * 2**63)
    return fraction_split(
        shiftright(random_order(key, seed), 1) - expected_boundary, share, stratified
    )


def folds(order: Column, count: int, stratified: bool = False) -> SplitSpec:
    """Build a spec for ``count`` contiguous folds. The first ``n mod count`` folds get one extra row."""
    return SplitSpec(
        order,
        lambda n: [i * (n // count) + min(i, n % count) for i in range(1, count)],
        stratified,
    )


def build_split_columns(
    df: DataFrame, specs: Sequence[SplitSpec], label: str | None = None
) -> list[Column]:
    """Build one split index expression per spec, for data with few classes. All specs share the same passes.

    Raises ``TooManyRowsError`` if there are too many classes to inline in the query plan.
    ``with_split_assignments`` supports any number of classes.
    """
    if label is None and any(spec.stratified for spec in specs):
        raise ValueError("a stratified cut needs a label")
    class_col = as_column(label) if label else lit(0)
    sort_keys = posexplode(array([spec.order.cast("bigint") for spec in specs])).alias(
        "cut", "value"
    )
    is_stratified = col("cut").isin(
        [i for i, spec in enumerate(specs) if spec.stratified]
    )
    sort_keys_df = df.select(class_col.alias("class"), sort_keys).withColumn(
        "class", when(is_stratified, col("class"))
    )

    classes = set()

    def get_boundary_ranks(series: tuple, count: int) -> list[int]:
        classes.add(series[1])
        if len(classes - {None}) > _FEW_CLASSES:
            raise TooManyRowsError(f"more than {_FEW_CLASSES} classes")
        return [end for end in specs[series[0]].ends(count) if end < count]

    split_cols = [lit(0)] * len(specs)
    for (index, value), stats in compute_order_statistics(
        sort_keys_df, ["cut", "class"], get_boundary_ranks
    ).items():
        spec, split_index = specs[index], lit(0)
        for number, rank in enumerate(
            get_boundary_ranks((index, value), stats.count), start=1
        ):
            split_index = when(spec.order >= stats.values[rank], number).otherwise(
                split_index
            )
        split_cols[index] = (
            when(class_col.eqNullSafe(value), split_index).otherwise(split_cols[index])
            if spec.stratified
            else split_index
        )
    return split_cols


def with_split_assignments(
    df: DataFrame, specs: Sequence[SplitSpec], label: str | None = None
) -> tuple[DataFrame, list[Column]]:
    """Return a DataFrame and its split index expressions, like ``build_split_columns`` but for any number of classes.

    Callers should drop the temporary ``_parts`` column after applying the expressions.
    """
    try:
        return df, build_split_columns(df, specs, label)
    except TooManyRowsError:
        assigned_df = df.withColumn("_parts", array().cast("array<int>"))
    # Regardless of the number of classes, n rows have fewer than sqrt(2n) distinct class sizes.
    sizes = df.groupBy(as_column(label)).count().select("count").distinct()
    sizes = {df.count(), *(row[0] for row in collect_bounded(sizes, "class sizes"))}
    for spec in specs:
        boundaries_df = create_local_dataframe(
            df.sparkSession,
            [(n, spec.ends(n)) for n in sizes],
            "_size bigint, _ends array<bigint>",
        )
        ranked_df = with_competition_rank(
            assigned_df,
            [spec.order],
            "_rank",
            [label] if spec.stratified else [],
            size="_size",
        )
        split_indices = expr(
            "array_append(_parts, size(filter(_ends, end -> _rank > end))) AS _parts"
        )
        assigned_df = ranked_df.join(broadcast(boundaries_df), "_size").select(
            *as_columns(df.columns), split_indices
        )
    return assigned_df, [col("_parts")[i] for i in range(len(specs))]


def with_holdout(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = 0.2,
    label: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for ``test_share`` of the rows, rounded up, and 'train' for the rest.

    The split is stratified by ``label`` if one is given.
    """
    df, (split_index,) = with_split_assignments(
        df, [holdout(key, test_share, stratified=label is not None, seed=seed)], label
    )
    return df.withColumn("split", when(split_index == 0, TEST).otherwise(TRAIN)).drop(
        "_parts"
    )


def with_holdout_and_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    count: int = 5,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split`` as in ``with_holdout``, and a stratified ``fold`` that is -1 for test rows."""
    order = random_order(key, seed)

    def get_boundaries(n: int) -> list[int]:
        (test_size,) = fraction_split(order, test_share).ends(n)
        return [
            test_size,
            *(test_size + end for end in folds(order, count).ends(n - test_size)),
        ]

    df, (split_index,) = with_split_assignments(
        df, [SplitSpec(order, get_boundaries, stratified=True)], label
    )
    return df.withColumns(
        {
            "fold": split_index - 1,
            "split": when(split_index == 0, TEST).otherwise(TRAIN),
        }
    ).drop("_parts")


def with_three_way_split(
    df: DataFrame,
    key: Sequence[str],
    label: str | None = None,
    validation_share: float = 0.2,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/validation/test ``split`` column and the class size as ``class_rows``.

    Validation and test get their shares of each class, rounded down, and train gets the rest. Null labels form
    their own class. High-cardinality labels fall back to shuffle-based ranking, which gives the same result.
    """
    order = random_order(key, seed)
    class_col = as_column(label) if label else lit("all")
    shares = [_to_fraction(test_share), _to_fraction(validation_share)]
    try:
        sizes = collect_bounded(df.groupBy(class_col).count(), "classes", _FEW_CLASSES)
    except TooManyRowsError:
        df = with_competition_rank(df, [order], "_rank", by=[label], size="class_rows")
        boundaries = accumulate(
            expr(f"class_rows * {share.numerator} div {share.denominator}")
            for share in shares
        )
        split_index = sum(
            (col("_rank") > boundary).cast("int") for boundary in boundaries
        )
    else:
        spec = SplitSpec(
            order,
            lambda n: list(accumulate(math.floor(n * share) for share in shares)),
            label is not None,
        )
        (split_index,) = build_split_columns(df, [spec], label)
        class_size = coalesce(
            *[when(class_col.eqNullSafe(value), size) for value, size in sizes], lit(0)
        )
        df = df.withColumn("class_rows", class_size.cast("bigint"))
    return df.withColumn("split", text_at([TEST, VALIDATION, TRAIN], split_index)).drop(
        "_rank"
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(col("split") == split)
