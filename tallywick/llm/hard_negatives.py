"""Hard negative mining for embedding models: triples of an anchor, a positive and a negative scoring just below it.

The search is exact. Candidates and anchors are each hash-partitioned by id into size-bounded blocks, so frequent
labels or vectors do not cause skew. Each pair of anchor and candidate blocks is processed in one task, which runs a
vertical scan and emits only its local top-k rows. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallywick.functions.columns import ColumnOrName, as_column, holds
from tallywick.functions.numeric import is_finite
from tallywick.llm.frames import with_shuffle_hash_hint
from tallywick.llm.vertical_scan import ColumnBlock
from tallywick.operators.ranking import top_k_per_group
from tallywick.session import ship_package, get_shuffle_partitions, stored

# Exclusive bound on scores, so that multiplying a score by 100 cannot overflow 64 bits.
_SCORE_LIMIT = 1 << 56
_MIN_BLOCK_ROWS = 4_096
# Per-row memory overhead in addition to the vector, measured in vector components.
_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mine hard negatives by inner product, after quantising each vector component ``x`` to ``floor(scale * x)``.

    An anchor's ``positives`` are the top-scoring other rows with the same label. For each positive, the
    ``negatives`` are the top-scoring rows with a different label that score between ``min_percent`` and
    ``max_percent`` of the positive's score. Each task holds about ``block_cells`` candidate vector components, and
    one eighth as many anchor components.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: float = 256.0
    block_cells: int = 1 << 23

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "counts must be positive, and 0 <= min_percent <= max_percent <= 100"
            )

    def mine(
        self,
        vectors: DataFrame,
        is_anchor: Column,
        label_column: ColumnOrName = "label",
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return one row per ``anchor_id``, ``positive_id`` and ``rank``, with the ``negative_id`` and both scores.

        Ties are broken by the smaller id. If there are fewer positives or negatives than requested, all available
        ones are used. Positives with no negatives are omitted.

        Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Rows are
        deduplicated by id, keeping the lowest label and vector. Shorter vectors, including empty ones, are
        zero-padded. Other columns are ignored regardless of name, and empty input produces no rows. Raises
        ``ValueError`` if the vectors are large enough for a score to overflow; lower ``scale`` in that case.
        """
        candidates = stored(
            self._quantised(vectors, is_anchor, label_column, id_column, vector_column),
            "vectors",
        )
        grid = _BlockGrid.over(candidates, self.block_cells)
        anchors = candidates.where("is_anchor")

        unbounded_windows = expr(
            f"array(struct(id AS subject, {-_SCORE_LIMIT}L AS floor, {_SCORE_LIMIT}L AS ceiling))"
        )
        positives = grid.search(
            anchors.withColumn("windows", unbounded_windows),
            self.positives,
            same_label=True,
        )
        positives = stored(
            positives.selectExpr(
                "anchor", "found AS subject", "score AS positive_score"
            ),
            "positives",
        )

        score_windows = positives.withColumns(
            {
                "floor": -_floor_percent("-positive_score", self.min_percent),
                "ceiling": _floor_percent("positive_score", self.max_percent),
            }
        )
        score_windows = score_windows.where("floor <= ceiling").groupBy(
            col("anchor").alias("id")
        )
        score_windows = score_windows.agg(
            collect_list(struct("subject", "floor", "ceiling")).alias("windows")
        )
        negatives = grid.search(
            anchors.join(with_shuffle_hash_hint(score_windows), "id"),
            self.negatives,
            same_label=False,
        )
        return negatives.join(
            with_shuffle_hash_hint(positives), ["anchor", "subject"]
        ).selectExpr(
            "anchor AS anchor_id",
            "subject AS positive_id",
            "rank",
            "found AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _quantised(
        self,
        vectors: DataFrame,
        is_anchor: Column,
        label_column: ColumnOrName,
        id_column: str,
        vector_column: str,
    ) -> DataFrame:
        """Return the valid rows, deduplicated by ``id``, with ``label``, quantised ``vector`` and ``is_anchor``."""
        candidates = vectors.select(
            as_column(id_column).alias("id"),
            as_column(label_column).alias("label"),
            as_column(vector_column).cast("array<double>").alias("vector"),
            holds(is_anchor).alias("is_anchor"),
        )
        candidates = candidates.where(
            isnotnull("id")
            & isnotnull("label")
            & forall("vector", lambda x: is_finite(x))
        )
        candidates = candidates.withColumn(
            "vector", transform("vector", lambda x: floor(x * self.scale))
        )
        min_row = F.min(struct("label", "vector", "is_anchor")).alias("row")
        return candidates.groupBy("id").agg(min_row).select("id", "row.*")


def _floor_percent(score_expr: str, percent: int) -> Column:
    return expr(
        f"({percent} * {score_expr} - pmod({percent} * {score_expr}, 100)) DIV 100"
    )


@dataclass(frozen=True)
class _BlockGrid:
    """Block partitioning of the candidate ``rows`` and the anchors: block counts, matrix width and dtype."""

    rows: DataFrame
    row_blocks: int
    anchor_blocks: int
    width: int
    dtype: type

    @classmethod
    def over(cls, candidates: DataFrame, block_cells: int) -> _BlockGrid:
        max_abs = "max(greatest(abs(double(array_min(vector))), abs(double(array_max(vector)))))"
        stats = candidates.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))", max_abs
        ).first()
        num_rows, num_anchors, width, max_abs = (value or 0 for value in stats)
        if width * max_abs**2 >= _SCORE_LIMIT:
            raise ValueError(
                "the scores of these vectors could overflow; use a smaller scale"
            )
        rows_per_block = max(1, block_cells // (width + _ROW_OVERHEAD))
        min_parallelism = min(
            get_shuffle_partitions(candidates.sparkSession), num_rows // _MIN_BLOCK_ROWS
        )
        block_counts = max(
            1, min_parallelism, math.ceil(num_rows / rows_per_block)
        ), max(1, math.ceil(8 * num_anchors / rows_per_block))
        return cls(
            candidates,
            *block_counts,
            width,
            np.int32 if width * max_abs**2 < 2**31 else np.int64,
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` ids (``found``) per ``anchor`` and window ``subject``, with ``rank`` and ``score``."""
        ship_package()
        width, dtype = self.width, self.dtype
        block_counts = {
            "row_block": self.row_blocks,
            "anchor_block": self.anchor_blocks,
        }

        def partition_by_block_pair(
            df: DataFrame, block_column: str, other_block_column: str
        ) -> DataFrame:
            df = df.drop("is_anchor").withColumn(
                block_column,
                pmod(xxhash64("id"), lit(block_counts[block_column])).cast("int"),
            )
            df = df.withColumn(
                other_block_column,
                explode(sequence(lit(0), lit(block_counts[other_block_column] - 1))),
            )
            # Block pairs are compute-heavy for their size, so Spark must not coalesce these partitions. Both sides
            # derive from the same DataFrame, so re-alias the columns with toDF() to avoid ambiguous references.
            return df.repartition(
                4 * self.row_blocks * self.anchor_blocks, *block_counts
            ).toDF(*df.columns)

        def scan_block_pair(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
            return _scan_block(candidates, anchors, k, same_label, width, dtype)

        schema = self.rows.selectExpr(
            "id AS anchor", "id AS subject", "id AS found", "0L AS score"
        ).schema
        block_pairs = partition_by_block_pair(
            self.rows, "row_block", "anchor_block"
        ).groupBy(*block_counts)
        block_pairs = block_pairs.cogroup(
            partition_by_block_pair(anchors, "anchor_block", "row_block").groupBy(
                *block_counts
            )
        )
        matches = block_pairs.applyInArrow(scan_block_pair, schema.toNullable())
        return top_k_per_group(
            matches, ["anchor", "subject"], [-col("score"), "found"], k, "rank"
        )


def _scan_block(
    candidates: pa.Table,
    anchors: pa.Table,
    k: int,
    same_label: bool,
    width: int,
    dtype: type,
) -> pa.Table:
    candidates = candidates.sort_by("id")
    windows = anchors["windows"].combine_chunks()
    subject_ids, lower_bounds, upper_bounds = windows.flatten().flatten()
    matches = [np.zeros((4, 0), dtype=np.int64)]
    if candidates.num_rows:
        block = ColumnBlock(_to_matrix(candidates["vector"], width, dtype))
        bounds = np.column_stack([lower_bounds, upper_bounds])
        labels, anchor_labels = _dictionary_encode_pair(
            candidates["label"], anchors["label"]
        )
        ids, anchor_ids = _dictionary_encode_pair(candidates["id"], anchors["id"])
        offsets = windows.offsets.to_numpy() - windows.offsets[0].as_py()
        for anchor_index, vector in enumerate(
            _to_matrix(anchors["vector"], width, dtype)
        ):
            has_same_label = labels == anchor_labels[anchor_index]
            eligible = (
                has_same_label & (ids != anchor_ids[anchor_index])
                if same_label
                else ~has_same_label
            )
            anchor_bounds = bounds[offsets[anchor_index] : offsets[anchor_index + 1]]
            window_indices, row_indices, scores = block.best_in_windows(
                vector, eligible, anchor_bounds, k
            )
            matches.append(
                np.array(
                    [
                        np.full(len(row_indices), anchor_index),
                        offsets[anchor_index] + window_indices,
                        row_indices,
                        scores,
                    ]
                )
            )
    anchor_index, window_indices, row_indices, scores = np.hstack(matches)
    columns = [
        anchors["id"].take(anchor_index),
        subject_ids.take(window_indices),
        candidates["id"].take(row_indices),
        pa.array(scores),
    ]
    return pa.table(columns, names=["anchor", "subject", "found", "score"])


def _to_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _dictionary_encode_pair(
    values: pa.ChunkedArray, other_values: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode two arrays of any type as integers using one dictionary. Entries missing from ``values`` map to -1."""
    dictionary = values.unique()
    return tuple(
        pc.index_in(array, dictionary).fill_null(-1).to_numpy()
        for array in (values, other_values)
    )
