"""Multi-way fixed effects regression, without materialising the dummy variables or their Gram matrix.

Rows are first aggregated into cells, one per observed combination of levels. The highest-cardinality factor is then
absorbed: its weights are the mean residuals given the other weights (Frisch and Waugh, 1933), so it can have any
number of levels and is never collected to the driver. The other weights are solved for by preconditioned conjugate
gradients, where each matrix-vector product is one pass over the cells without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, lit, struct

from tallywick.functions.columns import as_column, double_sql, number_at, text_at
from tallywick.functions.numeric import all_finite
from tallywick.models.newton import ConvergenceError
from tallywick.operators.blocks import Block, Blocks, matrix_column
from tallywick.operators.bounded import TooManyRowsError, create_local_dataframe
from tallywick.operators.joins import lookup_join
from tallywick.operators.ranking import with_competition_rank
from tallywick.operators.reshaping import melt
from tallywick.session import checkpoint, stored

# Caps the weight vector at 8 MiB, since every task receives and returns a vector of this length.
MAX_SOLVED_LEVELS = 1 << 20

_WEIGHTS_SCHEMA = "factor string, level string, rows bigint, mean double, weight double"


@dataclass(frozen=True, eq=False)
class FactorEffects:
    """A fitted fixed effects model.

    ``weights`` has one row per ``factor`` and ``level`` (both strings), with its row count ``rows``, target ``mean``
    and fitted ``weight``. Each factor's first level in code point order is the reference level and has weight 0.
    If there were no rows to fit, ``intercept``, ``r2`` and ``rmse`` are ``None``.
    """

    factors: Sequence[str]
    weights: DataFrame
    intercept: float | None
    r2: float | None
    rmse: float | None
    passes: int

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column: the intercept plus the row's level weights, or null if any level is unseen."""
        result = df.withColumn(output_col, lit(self.intercept).cast("double"))
        for factor in self.factors:
            factor_weights = self.weights.where(col("factor") == factor).selectExpr(
                "level AS _level", "weight AS _weight"
            )
            result = lookup_join(
                result.withColumn("_level", as_column(factor).cast("string")),
                factor_weights,
                ["_level"],
                "left",
            )
            result = result.withColumn(
                output_col, as_column(output_col) + col("_weight")
            ).drop("_level", "_weight")
        return result


def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    tolerance: float = 1e-7,
    max_passes: int = 2_000,
    cells_per_level: int = 10_000,
) -> FactorEffects:
    """Fit an unregularised model with an intercept, skipping rows with a null factor or a non-finite target.

    At convergence, each level's mean residual is within about ``tolerance`` times the target's standard deviation.
    If the weights are not unique, one valid solution is returned. To avoid skewed tasks, a level of the
    highest-cardinality factor with more than ``cells_per_level`` cells is solved for instead of absorbed.
    """
    level_cols = [f"level{i}" for i in range(len(factors))]
    spark = df.sparkSession
    level_exprs = [
        as_column(factor).cast("string").alias(level_col)
        for factor, level_col in zip(factors, level_cols)
    ]
    valid_rows = (
        df.where(all_finite([target]))
        .select(*level_exprs, as_column(target).cast("double").alias("y"))
        .dropna()
    )
    agg_exprs = ["count(*) AS n", "avg(y) AS mean", "var_pop(y) * count(*) AS scatter"]
    cells = stored(valid_rows.groupBy(level_cols).agg(*map(expr, agg_exprs)), "cells")
    agg_exprs = [
        "sum(n) AS rows",
        "sum(n * mean) / sum(n) AS mean",
        "count(*) AS cells",
    ]
    levels = checkpoint(
        melt(cells, level_cols, ["n", "mean"], "string")
        .groupBy("feature", "value")
        .agg(*map(expr, agg_exprs))
    )
    agg_exprs = [
        "count(*) AS levels",
        "sum(rows) AS rows",
        "sum(rows * mean) / sum(rows) AS mean",
    ]
    factor_stats = levels.groupBy("feature").agg(*map(expr, agg_exprs)).collect()
    if not factor_stats:
        return FactorEffects(
            factors,
            create_local_dataframe(spark, [], _WEIGHTS_SCHEMA),
            None,
            None,
            None,
            0,
        )
    absorbed_idx, _, row_count, grand_mean = max(
        factor_stats, key=lambda row: (row.levels, row.feature)
    )
    cells = cells.withColumn("mean", expr(f"mean - {double_sql(grand_mean)}"))

    solver_levels = levels.where(
        f"feature != {absorbed_idx} OR cells > {cells_per_level}"
    )
    solver_levels = checkpoint(
        with_competition_rank(solver_levels, ["feature", "value"], "place")
    )
    level_counts = (
        solver_levels.select("place", "rows")
        .limit(MAX_SOLVED_LEVELS + 1)
        .toArrow()
        .sort_by("place")
    )
    if level_counts.num_rows > MAX_SOLVED_LEVELS:
        raise TooManyRowsError(
            f"more than {MAX_SOLVED_LEVELS} levels outside the largest factor"
        )
    for factor_idx, level_col in enumerate(level_cols):
        index_lookup = solver_levels.where(col("feature") == factor_idx).selectExpr(
            f"value AS {level_col}", f"int(place) AS place{factor_idx}"
        )
        cells = lookup_join(cells, index_lookup, [level_col], "left").fillna(
            0, [f"place{factor_idx}"]
        )
    cells = stored(
        cells.withColumnRenamed(level_cols[absorbed_idx], "value").drop(*level_cols),
        "coded-cells",
    )
    total_ss = cells.selectExpr("sum(scatter + n * mean * mean)").first()[0]
    abs_tolerance = tolerance * (math.sqrt(total_ss / row_count) or 1.0) + 1e-14 * abs(
        grand_mean
    )
    with _build_grouped_blocks(cells, len(factors), absorbed_idx) as blocks:
        solution, passes = _solve(
            blocks,
            abs_tolerance * np.append(np.inf, level_counts["rows"].to_numpy()),
            max_passes,
        )

    def sum_weights(index_cols: Sequence[str]) -> Column:
        return (
            matrix_column(lambda x: solution[x.astype(np.intp)].sum(axis=1), index_cols)
            if index_cols
            else lit(0.0)
        )

    residual = col("mean") - sum_weights(
        [f"place{i}" for i in range(len(factors)) if i != absorbed_idx]
    )
    agg_exprs = [
        "sum(n * r) / sum(n) AS weight",
        "sum(scatter + n * r * r) - pow(sum(n * r), 2) / sum(n) AS error",
    ]
    absorbed_weights = (
        cells.withColumn("r", residual).groupBy("value").agg(*map(expr, agg_exprs))
    )
    solved_weights = solver_levels.where(col("feature") != absorbed_idx).withColumn(
        "weight", sum_weights(["place"])
    )
    weights = levels.where(col("feature") == absorbed_idx).join(
        absorbed_weights, "value"
    )
    weights = stored(
        weights.unionByName(solved_weights, allowMissingColumns=True), "weights"
    )

    agg_exprs = ["min_by(weight, value) AS first", "coalesce(sum(error), 0) AS error"]
    _, reference_weights, squared_errors = zip(
        *sorted(weights.groupBy("feature").agg(*map(expr, agg_exprs)).collect())
    )
    weight = col("weight") - number_at(reference_weights, "feature")
    residual_ss = max(sum(squared_errors), 0.0)
    weights = weights.select(
        text_at(factors, "feature"), "value", "rows", "mean", weight
    )
    fit_stats = (
        grand_mean + sum(reference_weights),
        1 - residual_ss / total_ss if total_ss else None,
        math.sqrt(residual_ss / row_count),
    )
    return FactorEffects(
        factors,
        weights.toDF("factor", "level", "rows", "mean", "weight"),
        *fit_stats,
        passes,
    )


def _build_grouped_blocks(
    cells: DataFrame, num_factors: int, absorbed_idx: int
) -> Blocks:
    """Build blocks with one row per absorbed level, holding its cells and the reciprocal of its row count.

    Every other cell gets its own row with ``inverse`` set to 0. Weight index 0 is a placeholder for all absorbed
    levels, and its weight is always 0.
    """
    cell_struct = struct("n", "mean", *[f"place{i}" for i in range(num_factors)])
    is_absorbed = col(f"place{absorbed_idx}") == 0
    absorbed_groups = (
        cells.where(is_absorbed)
        .groupBy("value")
        .agg(1 / F.sum("n"), collect_list(cell_struct))
        .drop("value")
    )
    groups = absorbed_groups.toDF("inverse", "cells").union(
        cells.where(~is_absorbed).select(lit(0.0), array(cell_struct))
    )
    return Blocks(groups, ["inverse"], cells="cells")


@dataclass(frozen=True, eq=False)
class _CellBlock:
    """A block's cells as arrays: ``group`` index, row count ``n`` and weight indices ``places`` (a row per factor)."""

    inverse: np.ndarray
    group: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, block: Block) -> _CellBlock:
        n, mean, *weight_indices = (
            field.to_numpy() for field in block.cells.flatten().flatten()
        )
        group_ids = np.repeat(np.arange(len(block.x)), block.cells.value_lengths())
        return cls(
            block.x[:, 0],
            group_ids,
            n.astype(float),
            mean,
            np.array(weight_indices, np.intp),
        )

    def totals(self, values: np.ndarray, size: int) -> np.ndarray:
        """Demean ``values`` within each absorbed level, then sum them by weight index, weighted by row count."""
        demeaned = self.n * (
            values
            - (np.bincount(self.group, self.n * values) * self.inverse)[self.group]
        )
        return sum(
            np.bincount(weight_indices, demeaned, size)
            for weight_indices in self.places
        )


def _matvec(weights: np.ndarray, block: Block) -> np.ndarray:
    cells = _CellBlock.of(block)
    return cells.totals(weights[cells.places].sum(axis=0), len(weights))


def _sum_residuals(weights: np.ndarray, block: Block) -> np.ndarray:
    cells = _CellBlock.of(block)
    return cells.totals(cells.mean - weights[cells.places].sum(axis=0), len(weights))


def _compute_diagonal(size: int, block: Block) -> np.ndarray:
    cells = _CellBlock.of(block)
    pair_keys, pair_indices = np.unique(
        cells.group * size + cells.places, return_inverse=True
    )
    (group_ids, weight_indices), row_counts = np.divmod(pair_keys, size), np.bincount(
        pair_indices.ravel(), np.tile(cells.n, len(cells.places))
    )
    return np.bincount(
        weight_indices, row_counts * (1 - row_counts * cells.inverse[group_ids]), size
    )


def _solve(
    blocks: Blocks, tolerances: np.ndarray, max_passes: int
) -> tuple[np.ndarray, int]:
    """Run Jacobi-preconditioned conjugate gradients until each level's residual sum is within its tolerance.

    Return the weights and the number of passes used.
    """
    passes = 0

    def run_pass(kernel: Callable, kernel_arg: object) -> np.ndarray:
        nonlocal passes
        if (passes := passes + 1) > max_passes:
            raise ConvergenceError(f"the weights did not settle in {max_passes} passes")
        return np.append(0.0, blocks.reduce(partial(kernel, kernel_arg))[1:])

    # The diagonal entry is 0 for a level that shares no absorbed level with another, and at least 0.5 otherwise.
    diagonal, weights = run_pass(_compute_diagonal, len(tolerances)), np.zeros(
        len(tolerances)
    )
    preconditioner = np.where(diagonal > 0.25, 1 / np.maximum(diagonal, 0.25), 0.0)
    # The incrementally updated residual accumulates rounding error, so recompute it before declaring convergence.
    while (np.abs(residual := run_pass(_sum_residuals, weights)) > tolerances).any():
        direction = preconditioner * residual
        rho = residual @ direction
        while (np.abs(residual) > tolerances / 2).any():
            matvec_product = run_pass(_matvec, direction)
            step_size = rho / (direction @ matvec_product)
            weights, residual = (
                weights + step_size * direction,
                residual - step_size * matvec_product,
            )
            prev_rho, rho = rho, residual @ (preconditioner * residual)
            direction = preconditioner * residual + rho / prev_rho * direction
    return weights, passes
