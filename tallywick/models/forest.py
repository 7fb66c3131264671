"""Random forests with fully grown trees, trained in a number of passes that does not scale with tree depth.

Distributed passes build the top tree by splitting only the nodes that are too large for one task. A single shuffle
then groups the rows of each smaller node, and a task grows its whole subtree (Panda, Herbach, Basu and Bayardo, 2009).
The model size scales with the training data, so the forest is kept as a DataFrame. Sampling is a deterministic
function of row keys and node IDs, so the trees do not depend on how the rows are partitioned. Each row is shuffled
once per tree, so rows are encoded with ``RowCodec`` and many are packed into one binary value.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tallywick.functions.columns import as_columns, holds, text_at
from tallywick.functions.numeric import all_finite
from tallywick.models.cart import VOTE_SCALE, NODE_SCHEMA, RankedRows, ArrayTree
from tallywick.models.crowns import Crown, TreePlan, bare_crown, grow_crowns
from tallywick.models.newton import RowWeights
from tallywick.models.row_codes import RowCodec
from tallywick.models.trees import Binning, bootstrap
from tallywick.models.tuning import outside_fold
from tallywick.operators.blocks import (
    Block,
    Blocks,
    flat_map_blocks,
    score_column,
    aggregate_blocks,
)
from tallywick.operators.joins import get_broadcast_threshold, lookup_join
from tallywick.session import get_shuffle_partitions, stored

ROWS_PER_TASK = 400_000

# A 64-bit node ID holds the index within the subtree in its upper half and the subtree root ID (the ``stump``
# column) in its lower half.
_SUBTREE_BITS = 32
_NODE_BYTES = 36
_TOP_TREE_BINS = 64
_SHUFFLE_BLOCK_ROWS = 1 << 17
# Shuffle bytes that a task can read or write without spilling.
_TASK_BYTES = 64 << 20
# Rows to score are indexed within pages, so a two-byte offset identifies the row that a vote belongs to.
_PAGE_BITS = 16
_PACKED_ROWS_SCHEMA = "tree int, stump bigint, rows binary"
_PACKED_ROWS_COLUMNS = ["tree", "stump", "rows"]
_VOTES_SCHEMA = "trial bigint, stage bigint, key bigint, y bigint, votes bigint"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree samples about ``row_share`` of the rows with replacement.

    Each split tries ``features_per_split`` random features, by default the square root of the feature count. More
    are tried if all of those are constant.
    """

    trees: int = 100
    features_per_split: int | None = None
    row_share: float = 1.0
    max_depth: int | None = None
    seed: int = 42

    def plans(
        self, num_features: int, row_weights: RowWeights | None = None
    ) -> list[TreePlan]:
        max_features = (
            math.isqrt(num_features)
            if self.features_per_split is None
            else self.features_per_split
        )
        if (
            self.trees < 1
            or not 1 <= max_features <= num_features
            or not 0 < self.row_share <= 10
        ):
            raise ValueError(
                f"a forest needs trees, 1 to {num_features} features per split and a row share in (0, 10]"
            )
        depth = math.inf if self.max_depth is None else self.max_depth
        seeds = [(self.seed, tree_id) for tree_id in range(self.trees)]
        return [
            TreePlan(
                bootstrap(self.row_share, *seed, among=row_weights),
                max_features,
                depth,
                seed,
            )
            for seed in seeds
        ]


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest.

    ``nodes`` has one row per ``tree`` and ``node``, with the root at node 0. A tree with an empty sample has no rows.
    """

    nodes: DataFrame

    def rules(self, features: Sequence[str]) -> DataFrame:
        """Return the nodes with their feature names and sampled row counts per label."""
        return self.nodes.withColumn("feature", text_at(features, "feature"))

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str = "probability"
    ) -> DataFrame:
        """Add the positive-class probability averaged over the trees, or null if a feature is null or not finite.

        A forest that fits ``spark.tallywick.broadcastBytes`` is broadcast. Otherwise only its top trees are, and the
        rows are shuffled to the subtrees. Both strategies give bit-identical scores.
        """
        if self.nodes.count() * _NODE_BYTES > get_broadcast_threshold(df.sparkSession):
            return lookup_join(
                df, self._scores_by_shuffle(df, features, output_col), features, "left"
            )
        trees = df.sparkSession.sparkContext.broadcast(
            list(_collect_tree_rules(self.nodes).values())
        )

        def predict_probability(x: np.ndarray) -> np.ndarray:
            return sum(tree.votes(x) for tree in trees.value) / float(
                VOTE_SCALE * len(trees.value)
            )

        return df.withColumn(output_col, score_column(predict_probability, features))

    def _scores_by_shuffle(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        points = (
            df.select(as_columns(features))
            .where(holds(all_finite(features)))
            .distinct()
        )
        points = stored(
            points.withColumn("_point", monotonically_increasing_id()), "points"
        )
        top_trees = _collect_tree_rules(
            self.nodes.where(col("node") < 1 << _SUBTREE_BITS)
        )

        def compute_block_stats(
            block: Block,
        ) -> tuple[RowCodec, dict[tuple[int, int], int]]:
            x = np.asfortranarray(block.x)
            rows = np.arange(len(block.x))
            counts = {
                (tree_id, root_id): len(indices)
                for tree_id, tree in top_trees.items()
                for root_id, indices in tree.partition(x, rows)
            }
            return RowCodec.of(x), counts

        if (stats := aggregate_blocks(points, features, compute_block_stats)) is None:
            return points.drop("_point").withColumn(
                output_col, lit(None).cast("double")
            )
        votes = self._votes(points, features, top_trees, *stats)
        mean_vote = coalesce("_votes", lit(0)) / (len(top_trees) * float(VOTE_SCALE))
        return (
            points.join(votes, "_point", "left")
            .withColumn(output_col, mean_vote)
            .drop("_point", "_votes")
        )

    def _votes(
        self,
        points: DataFrame,
        features: Sequence[str],
        top_trees: dict[int, ArrayTree],
        codec: RowCodec,
        point_counts: dict[tuple[int, int], int],
    ) -> DataFrame:
        """Return the total ``_votes`` per ``_point``, omitting points with no votes.

        ``point_counts`` holds the number of points per tree and subtree root.
        """
        spark = points.sparkSession
        record_dtype = np.dtype([("x", codec.dtype), ("place", "<u2")])
        num_partitions = math.ceil(
            sum(point_counts.values()) * record_dtype.itemsize / _TASK_BYTES
        )
        num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)

        def route_to_subtrees(block: Block) -> Iterator[pa.RecordBatch]:
            x = np.asfortranarray(block.x)
            pages = block.key >> _PAGE_BITS
            records = _build_records(
                record_dtype, x=codec.encode(x), place=block.key % (1 << _PAGE_BITS)
            )
            for page, rows in _group_indices_by_value(pages):
                for tree_id, tree in top_trees.items():
                    packed_rows = _pack_rows_by_subtree(
                        tree_id, records, tree.partition(x, rows)
                    )
                    yield pa.record_batch(
                        [*packed_rows.columns, np.full(len(packed_rows), page)],
                        [*_PACKED_ROWS_COLUMNS, "page"],
                    )

        def score_subtree(packed_rows: pa.Table, subtree: pa.Table) -> pa.Table:
            records = _deserialise_records(packed_rows["rows"], record_dtype)
            byte_sizes = pc.binary_length(packed_rows["rows"]).to_numpy()
            nodes = pa.concat_tables(
                pa.ipc.open_stream(payload).read_all()
                for payload in subtree["nodes"].to_pylist()
            )
            votes = ArrayTree.from_nodes(nodes.sort_by("node")).votes(
                codec.decode(records["x"])
            )
            nonzero_indices = np.flatnonzero(votes > 0)
            index_groups = np.split(
                nonzero_indices,
                nonzero_indices.searchsorted(
                    byte_sizes.cumsum() // record_dtype.itemsize
                ),
            )[:-1]
            packed_columns = (
                _serialise_groups(values, index_groups)
                for values in (records["place"].copy(), votes)
            )
            return pa.table(
                [packed_rows["page"], *packed_columns],
                names=["page", "places", "votes"],
            )

        # Handle skew by splitting a subtree's rows into chunks and replicating the subtree to each chunk. The size
        # of the top trees bounds this lookup table.
        join_keys = ["tree", "stump"]
        chunk_table = pa.table(
            [
                *zip(*point_counts),
                [math.ceil(count / ROWS_PER_TASK) for count in point_counts.values()],
            ],
            [*join_keys, "chunks"],
        )
        chunk_counts = broadcast(
            spark.createDataFrame(chunk_table, "tree int, stump bigint, chunks bigint")
        )
        partitioned = points.repartition(
            num_partitions, shiftright("_point", _PAGE_BITS - 1)
        ).sortWithinPartitions("_point")
        packed_rows = flat_map_blocks(
            partitioned,
            features,
            route_to_subtrees,
            f"{_PACKED_ROWS_SCHEMA}, page bigint",
            key="_point",
        ).join(chunk_counts, join_keys)
        packed_rows = packed_rows.selectExpr(
            *join_keys, "rows", "page", "pmod(xxhash64(rows), chunks) AS chunk"
        )
        subtrees = self.nodes.mapInArrow(
            _serialise_subtrees, "tree int, stump bigint, nodes binary"
        ).join(chunk_counts, join_keys)
        subtrees = subtrees.selectExpr(
            *join_keys, "nodes", "explode(sequence(0L, chunks - 1)) AS chunk"
        )
        left, right = (
            df.repartition(num_partitions, *join_keys, "chunk").groupBy(
                *join_keys, "chunk"
            )
            for df in (packed_rows, subtrees)
        )
        votes = left.cogroup(right).applyInArrow(
            score_subtree, "page bigint, places binary, votes binary"
        )
        return (
            votes.repartition(num_partitions, "page")
            .groupBy("page")
            .applyInArrow(_sum_page_votes, "_point bigint, _votes bigint")
        )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings,
    task_rows: int = ROWS_PER_TASK,
) -> Forest:
    """Fit a random forest to a 0/1 ``label`` using Gini impurity. ``key`` must be a unique integer column."""
    with Blocks(train_df, features, key=key, y=label) as blocks:
        builder = _ForestBuilder.prepare(
            train_df, features, blocks, settings.plans(len(features)), task_rows
        )
        top_nodes = [
            top_tree.rules.to_nodes(tree_id, np.arange(len(top_tree.depth)))
            for tree_id, top_tree in enumerate(builder.crowns)
        ]
        top_nodes = pa.concat_tables(
            nodes.filter(~top_tree.is_stump)
            for nodes, top_tree in zip(top_nodes, builder.crowns)
        )
        empty_nodes = top_nodes.schema.empty_table()

        def build_subtree_nodes(packed_rows: pa.Table) -> pa.Table:
            root_id = packed_rows["stump"][0].as_py()
            tables = [empty_nodes]
            for tree_id, subtree, _ in builder.subtrees(packed_rows):
                tables.append(
                    subtree.to_nodes(
                        tree_id, np.arange(len(subtree.left)) << _SUBTREE_BITS | root_id
                    )
                )
            return pa.concat_tables(tables)

        top_nodes_df = train_df.sparkSession.createDataFrame(
            top_nodes, NODE_SCHEMA
        ).where("negatives + positives > 0")
        return Forest(
            stored(
                builder.completed(blocks, build_subtree_nodes, NODE_SCHEMA).union(
                    top_nodes_df
                ),
                "forest",
            )
        )


def cross_validate_forests(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    trials: Sequence[tuple[ForestSettings, int]],
    tree_counts: Sequence[int],
    task_rows: int = ROWS_PER_TASK,
) -> np.ndarray:
    """Return the validation accuracy of each trial at each forest size in ``tree_counts``.

    A trial pairs forest settings with the value of the ``fold`` column to hold out. All trials share the same passes
    and shuffle. Validation rows are shuffled along with the sampled rows, so no tree needs to be stored.
    """
    plans = [
        plan
        for settings, fold in trials
        for plan in settings.plans(len(features), outside_fold(fold))
    ]
    trial_trees = [
        (trial, tree_index)
        for trial, (settings, _) in enumerate(trials)
        for tree_index in range(settings.trees)
    ]
    folds = [trials[trial][1] for trial, _ in trial_trees]
    stages = sorted(tree_counts)
    with Blocks(train_df, features, key=key, y=label, fold="fold") as blocks:
        builder = _ForestBuilder.prepare(
            train_df, features, blocks, plans, task_rows, folds
        )

        def count_votes(packed_rows: pa.Table) -> pa.Table:
            totals = defaultdict(int)
            columns = [np.zeros((5, 0), np.int64)]
            for tree_id, subtree, block in builder.subtrees(packed_rows):
                trial, tree_index = trial_trees[tree_id]
                stage = np.searchsorted(stages, tree_index, side="right")
                held_out = block.x.T.compress(block.fold == folds[tree_id], axis=1).T
                totals[trial, stage, folds[tree_id]] += (
                    2 * subtree.votes(held_out) - VOTE_SCALE
                )
            for (trial, stage, fold), votes in totals.items():
                held_out = block.fold == fold
                columns.append(
                    np.broadcast_arrays(
                        trial, stage, block.key[held_out], block.y[held_out], votes
                    )
                )
            return pa.table(
                list(np.hstack(columns)), names=["trial", "stage", "key", "y", "votes"]
            )

        margin_exprs = [
            expr(f"sum(if(stage <= {stages.index(size)}, votes, 0)) AS lead{i}")
            for i, size in enumerate(tree_counts)
        ]
        margins = (
            builder.completed(blocks, count_votes, _VOTES_SCHEMA)
            .groupBy("trial", "key", "y")
            .agg(*margin_exprs)
        )
        accuracy_df = margins.groupBy("trial").agg(
            *[expr(f"avg(int(int(lead{i} > 0) = y))") for i in range(len(tree_counts))]
        )
        accuracies_by_trial = {
            trial: accuracies for trial, *accuracies in accuracy_df.collect()
        }
    return np.array(
        [
            accuracies_by_trial.get(trial, [np.nan] * len(tree_counts))
            for trial in range(len(trials))
        ]
    )


@dataclass(frozen=True, eq=False)
class _ForestBuilder:
    """Grows the subtrees below the fitted top trees in ``crowns``.

    If no top tree has a split, each group of ``bundle`` trees shares one copy of the rows. If ``folds`` is set, each
    tree also receives the rows of its validation fold.
    """

    plans: Sequence[TreePlan]
    crowns: Sequence[Crown]
    bundle: int
    rows: int
    codes: RowCodec
    folds: Sequence[int] | None

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        blocks: Blocks,
        plans: Sequence[TreePlan],
        task_rows: int,
        folds: Sequence[int] | None = None,
    ) -> _ForestBuilder:
        def compute_block_stats(block: Block) -> tuple[int, int, RowCodec]:
            return (
                len(block.y),
                np.count_nonzero(np.isin(block.y, (0, 1))),
                RowCodec.of(_to_labelled_matrix(block)),
            )

        num_rows, num_valid_labels, codec = blocks.reduce(compute_block_stats)
        if num_valid_labels < num_rows:
            raise ValueError("labels must be 0 or 1")
        if num_rows <= task_rows:
            trees_per_group = math.ceil(
                len(plans) / (4 * get_shuffle_partitions(train_df.sparkSession))
            )
            return cls(
                plans,
                [bare_crown()] * len(plans),
                min(trees_per_group, 8 * task_rows // num_rows),
                num_rows,
                codec,
                folds,
            )
        top_trees = grow_crowns(
            blocks, Binning.fit(train_df, features, _TOP_TREE_BINS), plans, task_rows
        )
        return cls(plans, top_trees, 1, num_rows, codec, folds)

    def completed(
        self, blocks: Blocks, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group the packed rows by subtree and apply ``func`` to each group."""
        routing_trees = self.crowns[:: self.bundle]
        num_subtrees = sum(
            np.count_nonzero(top_tree.is_stump) for top_tree in routing_trees
        )
        num_tasks = math.ceil(
            self.rows * len(routing_trees) * self._record.itemsize / _TASK_BYTES
        )
        packed_rows = blocks.flat_map(
            self._deal, _PACKED_ROWS_SCHEMA, num_tasks, _SHUFFLE_BLOCK_ROWS
        )
        return (
            packed_rows.repartition(1 + int(num_subtrees), "tree", "stump")
            .groupBy("tree", "stump")
            .applyInArrow(func, schema)
        )

    def subtrees(self, packed_rows: pa.Table) -> Iterator[tuple[int, ArrayTree, Block]]:
        """Grow a subtree for each tree that shares these rows, yielding the tree ID, subtree and decoded rows."""
        first_tree_id = packed_rows["tree"][0].as_py()
        root_id = packed_rows["stump"][0].as_py()
        records = _deserialise_records(packed_rows["rows"], self._record)
        columns = self.codes.decode(records["x"])
        key = records["key"].copy() if self._sends_keys else None
        block = Block(
            x=columns[:, :-2],
            y=columns[:, -2].astype(np.int32),
            fold=columns[:, -1],
            key=key,
        )
        ranked = RankedRows(block.x, block.y)
        for tree_id, plan in enumerate(
            self.plans[first_tree_id : first_tree_id + self.bundle], start=first_tree_id
        ):
            if (
                sample_counts := (
                    plan.draws(block) if self._sends_keys else records["draws"]
                )
            ).any():
                remaining_depth = plan.max_depth - self.crowns[tree_id].depth[root_id]
                yield tree_id, ranked.grow(
                    sample_counts,
                    plan.features_per_split,
                    remaining_depth,
                    *plan.seed,
                    root_id,
                ), block

    @property
    def _sends_keys(self) -> bool:
        """Whether shuffled rows include their keys. A row used only to train one tree needs just its sample count."""
        return self.bundle > 1 or bool(self.folds)

    @property
    def _record(self) -> np.dtype:
        return np.dtype(
            [
                ("x", self.codes.dtype),
                ("key", "<i8") if self._sends_keys else ("draws", "u1"),
            ]
        )

    def _deal(self, block: Block) -> Iterator[pa.RecordBatch]:
        x = np.asfortranarray(block.x)
        key_fields = {"key": block.key} if self._sends_keys else {}
        records = _build_records(
            self._record, x=self.codes.encode(_to_labelled_matrix(block)), **key_fields
        )
        for tree_id in range(0, len(self.plans), self.bundle):
            top_tree, sample_counts = self.crowns[tree_id], (
                self.plans[tree_id].draws(block)
                if self.bundle == 1
                else np.ones(len(x))
            )
            if not self._sends_keys:
                records["draws"] = sample_counts
            rows = np.flatnonzero(
                (sample_counts > 0) | (block.fold == self.folds[tree_id])
                if self.folds
                else sample_counts > 0
            )
            yield _pack_rows_by_subtree(
                tree_id,
                records,
                (
                    group
                    for group in top_tree.rules.partition(x, rows)
                    if top_tree.is_stump[group[0]]
                ),
            )


def _to_labelled_matrix(block: Block) -> np.ndarray:
    """Stack the features, label and fold into one matrix."""
    return np.column_stack(
        [block.x, block.y, getattr(block, "fold", np.zeros(len(block.y)))]
    )


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields["x"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_rows_by_subtree(
    tree_id: int, records: np.ndarray, subtree_rows: Iterable[tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    """Pack a block's rows into one binary value per subtree, so the shuffle does not have to sort individual rows."""
    rows_by_root = dict(subtree_rows)
    key_columns = np.full(len(rows_by_root), tree_id, np.int32), np.fromiter(
        rows_by_root, np.int64
    )
    return pa.record_batch(
        [*key_columns, _serialise_groups(records, rows_by_root.values())],
        _PACKED_ROWS_COLUMNS,
    )


def _serialise_groups(values: np.ndarray, groups: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([values.take(rows).tobytes() for rows in groups], pa.binary())


def _deserialise_records(
    payloads: pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values.take(order), return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _serialise_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of nodes into one compressed Arrow IPC stream per subtree."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for nodes in batches:
        root_ids = nodes["node"].to_numpy() % (1 << _SUBTREE_BITS)
        for subtree_key, rows in _group_indices_by_value(
            nodes["tree"].to_numpy().astype(np.int64) << _SUBTREE_BITS | root_ids
        ):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), nodes.schema, options=options
            ) as writer:
                writer.write(nodes.take(rows))
            tree_id, root_id = divmod(subtree_key, 1 << _SUBTREE_BITS)
            yield pa.record_batch(
                {
                    "tree": np.int32([tree_id]),
                    "stump": [root_id],
                    "nodes": [sink.getvalue().to_pybytes()],
                }
            )


def _sum_page_votes(page: pa.Table) -> pa.Table:
    totals = np.zeros(1 << _PAGE_BITS, np.int64)
    np.add.at(
        totals,
        _deserialise_records(page["places"], "<u2").astype(np.intp),
        _deserialise_records(page["votes"], "<i8"),
    )
    offsets = np.flatnonzero(totals)
    return pa.table(
        {
            "_point": page["page"][0].as_py() << _PAGE_BITS | offsets,
            "_votes": totals[offsets],
        }
    )


def _collect_tree_rules(nodes: DataFrame) -> dict[int, ArrayTree]:
    table = nodes.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    tree_ids, starts, sizes = np.unique(
        table["tree"].to_numpy(), return_index=True, return_counts=True
    )
    return {
        int(tree_id): ArrayTree.from_nodes(table.slice(start, size))
        for tree_id, start, size in zip(tree_ids, starts, sizes)
    }
