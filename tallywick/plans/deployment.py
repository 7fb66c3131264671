"""Model deployment: save models with their preprocessing stages, then reload them to batch score raw rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallywick.operators.splits import TRAIN, filter_split
from tallywick.pipelines.persistence import load_model
from tallywick.plans import census, fleet, stores
from tallywick.session import run_concurrently
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = ["saved_model_scoring"]

UNUSED = "unused"


class _TableSpec(NamedTuple):
    """A raw table's name, key column, target column (``answer``) and loader for its labelled train/test rows."""

    name: str
    key: str
    answer: str
    labelled_rows: Callable[[SparkSession, str], DataFrame]


_STORES = _TableSpec("stores", stores.KEY, "high", stores.labelled_rows)
_MODELS: dict[str, tuple[_TableSpec, Callable[[], Pipeline]]] = {
    "forest": (_STORES, stores.forest_pipeline),
    "bagging": (_STORES, stores.bagging_pipeline),
    "regularized": (
        _TableSpec("census", census.KEY, "income", census.labelled_rows),
        census.boosting_pipeline,
    ),
    "rbf": (
        _TableSpec("drivers", fleet.KEY, "flagged", fleet.labelled_rows),
        fleet.radial_pipeline,
    ),
}


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    models: Sequence[str] = tuple(_MODELS),
) -> DataFrame:
    """Save four models with their cleaning and encoding stages, reload them and score every raw row, labelled or not.

    The models are random forest and bagging (stores), regularised boosting (census) and an RBF kernel model (fleet).
    Set ``model_dir`` to the ``models`` directory of an earlier run to skip training. The target column is dropped
    before scoring: ``label`` and ``split`` are joined on afterwards, and are null and 'unused' for rows in neither
    split. A store or driver with a missing feature gets no score; missing census values use the saved imputation values.
    """
    output = JobOutput(spark, "saved_model_scoring", output_dir)
    tables = list({_MODELS[name][0]: None for name in models})
    labelled_dfs = run_concurrently(
        spark, *[partial(table.labelled_rows, spark, data_dir) for table in tables]
    )
    labelled_by_table = dict(zip(tables, labelled_dfs))

    def score_with_model(name: str) -> DataFrame:
        table, build_pipeline = _MODELS[name]
        if model_dir is None:
            output.model(
                f"models/{name}",
                build_pipeline().fit(filter_split(labelled_by_table[table], TRAIN)),
            )
        model = load_model(spark, f"{model_dir or output.path('models')}/{name}")
        scored_df = model.transform(
            read_table(spark, data_dir, table.name).drop(table.answer)
        )
        return scored_df.join(
            labelled_by_table[table].select(table.key, "label", "split"),
            table.key,
            "left",
        ).select(
            lit(name).alias("model"),
            col(table.key).alias("row_key"),
            "label",
            coalesce("split", lit(UNUSED)).alias("split"),
            "score",
            "prediction",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(score_with_model, name) for name in models]),
    )
