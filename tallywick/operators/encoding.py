"""Categorical encoders for string columns. Levels are fitted once and sorted by code point."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)

from tallywick.functions.columns import as_column, as_columns
from tallywick.operators.bounded import (
    TooManyRowsError,
    collect_bounded,
    create_local_dataframe,
)
from tallywick.operators.joins import lookup_join
from tallywick.operators.ranking import with_competition_rank
from tallywick.operators.reshaping import melt
from tallywick.session import checkpoint

MAX_ONE_HOT_LEVELS = 4_000
_MAX_LITERAL_LEVELS = 1_000


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt(df, columns, as_type="string").dropna().distinct()


def fit_levels(
    df: DataFrame, columns: Sequence[str], limit: int = _MAX_LITERAL_LEVELS
) -> dict[str, list[str]]:
    """Return each column's sorted distinct non-null values. Raise ``TooManyRowsError`` above ``limit`` in total."""
    levels = {name: [] for name in columns}
    for feature, value in sorted(
        collect_bounded(_distinct_levels(df, columns), "levels", limit)
    ):
        levels[columns[feature]].append(value)
    return levels


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes strings as zero-based indices into the fitted levels; null and unseen values become -1.

    Low-cardinality levels are inlined in the query plan as literals. High-cardinality levels are joined from the
    ``codes`` lookup table.
    """

    columns: Sequence[str]
    levels: Mapping[str, Sequence[str]] | None = None
    codes: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        literal_levels: int = _MAX_LITERAL_LEVELS,
    ) -> OrdinalEncoder:
        try:
            return cls(columns, levels=fit_levels(df, columns, literal_levels))
        except TooManyRowsError:
            ranked_df = with_competition_rank(
                _distinct_levels(df, columns), ["value"], "_place", by=["feature"]
            )
            return cls(columns, codes=checkpoint(ranked_df))

    def transform(
        self, df: DataFrame, refuse_unseen: bool = False, keep_null: bool = False
    ) -> DataFrame:
        """Replace the fitted columns with their ordinal codes.

        With ``refuse_unseen``, unseen values fail the job. With ``keep_null``, nulls are preserved.
        """

        def encode_column(name: str, rank: Column) -> Column:
            index = (coalesce(rank, lit(0)) - 1).cast("int")
            if keep_null:
                index = when(as_column(name).isNotNull(), index)
            if not refuse_unseen:
                return index
            is_unseen = (index < 0) & as_column(name).isNotNull()
            return when(is_unseen, raise_error(f"unseen level in {name}")).otherwise(
                index
            )

        if self.levels is not None:
            ranks = {
                name: array_position(
                    lit(list(levels)).cast("array<string>"), as_column(name)
                )
                for name, levels in self.levels.items()
            }
            return df.withColumns(
                {name: encode_column(name, rank) for name, rank in ranks.items()}
            )
        for feature, name in enumerate(self.columns):
            lookup = self.codes.where(col("feature") == feature).select(
                col("value").alias(name), "_place"
            )
            encoded_df = lookup_join(df, lookup, [name], "left").withColumn(
                name, encode_column(name, col("_place"))
            )
            df = encoded_df.select(as_columns(df.columns))
        return df


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each string column as one 0/1 ``<column>_<level>`` column per level. Null and unseen values are all 0."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        drop_first: bool = False,
        max_levels: int = MAX_ONE_HOT_LEVELS,
    ) -> OneHotEncoder:
        """Fit the levels, raising ``TooManyRowsError`` if there are more than ``max_levels`` in total.

        The limit exists because fitting a linear model needs memory quadratic in the number of levels.
        """
        levels_by_column = fit_levels(df, columns, max_levels)
        return cls(
            {
                name: levels[1:] if drop_first else levels
                for name, levels in levels_by_column.items()
            }
        )

    @property
    def outputs(self) -> dict[str, tuple[str, str]]:
        """Mapping from each output column name to its source column and level.

        Spark column names are case-insensitive, so colliding names get a numeric suffix.
        """
        outputs, used_names = {}, set()
        for column, levels in self.levels.items():
            for level in levels:
                name, suffix = f"{column}_{level}", 1
                while name.lower() in used_names:
                    suffix += 1
                    name = f"{column}_{level}_{suffix}"
                used_names.add(name.lower())
                outputs[name] = (column, level)
        return outputs

    def transform(self, df: DataFrame) -> DataFrame:
        dummy_columns = {
            name: as_column(column).eqNullSafe(level).cast("int")
            for name, (column, level) in self.outputs.items()
        }
        return df.withColumns(dummy_columns).drop(*self.levels)

    def transform_sparse(self, df: DataFrame) -> DataFrame:
        """Replace each value with the index of its dummy column in ``outputs``, or -1 if it has none."""
        output_levels = list(self.outputs.values())
        for name in self.levels:
            level_indices = [
                (level, index)
                for index, (column, level) in enumerate(output_levels)
                if column == name
            ]
            lookup = broadcast(
                create_local_dataframe(
                    df.sparkSession, level_indices, "_level string, _position int"
                )
            )
            joined_df = df.join(lookup, as_column(name) == col("_level"), "left")
            df = joined_df.withColumn(name, coalesce("_position", lit(-1))).drop(
                "_level", "_position"
            )
        return df
