"""Tests for hard-negative mining against brute-force pairwise scoring in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallywick.llm.hard_negatives import HardNegativeMiner
from tallywick.llm.vertical_scan import ColumnBlock
from tests.llm.texts import collect_sorted_tuples, with_conflicting_columns
from tests.tables import make_df_from_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triples(
    rows, anchor_stride: int, miner: HardNegativeMiner
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(miner.scale * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor_id in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        label, vector = valid_rows[anchor_id]
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, other))
            for vec_id, (_, other) in valid_rows.items()
            if vec_id != anchor_id
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive_id in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == label
        ][: miner.positives]:
            low, high = (
                miner.min_percent * scores[positive_id],
                miner.max_percent * scores[positive_id],
            )
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if valid_rows[vec_id][0] != label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, vec_id in enumerate(negative_ids[: miner.negatives], start=1):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        vec_id,
                        scores[positive_id],
                        scores[vec_id],
                    )
                )
    return sorted(triples)


@given(st.integers(0, 2**32), st.integers(1, 60), st.integers(0, 30), st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_scan_returns_top_k_rows_per_score_window(seed, n_rows, n_dims, top_k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (n_rows, n_dims), dtype=np.int32)
    eligible = rng.random(n_rows) < rng.random()
    anchor = (rng.integers(-2, 3, n_dims) * 4 ** rng.integers(0, 4, n_dims)).astype(
        np.int32
    )
    scores = vectors @ anchor
    windows = np.vstack([np.sort(rng.choice(scores, (3, 2))), [-(2**56), 2**56]])[
        : rng.integers(1, 5)
    ]
    ranked = [row for row in np.argsort(-scores, kind="stable") if eligible[row]]
    expected = [
        (window, row, scores[row])
        for window, (low, high) in enumerate(windows)
        for row in [row for row in ranked if low <= scores[row] <= high][:top_k]
    ]
    assert (
        list(
            zip(*ColumnBlock(vectors).best_in_windows(anchor, eligible, windows, top_k))
        )
        == expected
    )


def test_scan_prunes_most_cells_when_few_dimensions_dominate_anchor():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 256, (20_000, 128))
    block = ColumnBlock(vectors)
    anchor = rng.permutation(1 + (4_000 * 0.6 ** np.arange(128)).astype(np.int64))
    sorted_scores = np.sort(vectors @ anchor)[::-1]
    _, _, scores = block.best_in_windows(
        anchor,
        np.ones(20_000, bool),
        np.array([[sorted_scores[50] * 4 // 5, sorted_scores[50]]]),
        5,
    )
    assert (
        scores.tolist() == sorted_scores[50:55].tolist()
        and block.cells_read < vectors.size / 8
    )


@pytest.mark.parametrize(
    "miner",
    [
        HardNegativeMiner(),
        HardNegativeMiner(
            3, 2, min_percent=50, max_percent=95, scale=1e6, block_cells=3_000
        ),
    ],
    ids=["one block", "many blocks"],
)
def test_triples_match_brute_force(spark, miner):
    # Use a coarse grid of synthetic vectors to force tied scores. A third of the rows share one vector and label.
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, (rng.integers(-4, 5, 12) / 7).tolist(), int(rng.integers(3)))
        for vec_id in range(-20, 400)
    ]
    rows[::3] = [(vec_id, *rows[1][1:]) for vec_id, *_ in rows[::3]]
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [0.5, -0.5],
        [0.25] * 20,
    ]
    rows += [(400 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (500, [1.0] * 12, None),
        (None, [1.0] * 12, 1),
        (510, [1.0] * 12, 7),
        rows[30],
        (20, [-1.0] * 12, 0),
    ]
    rows += [(520, [1.0] * 12, 8), (521, [-1.0] * 12, 8)]
    vectors_df = with_conflicting_columns(
        make_df_from_rows(spark, rows, VECTORS_SCHEMA),
        "id",
        "vector",
        "score",
        "rank",
        "is_anchor",
        "a.b",
    )
    expected = brute_force_triples(rows, 10, miner)
    assert (
        len(expected) > 200
        and collect_sorted_tuples(miner.mine(vectors_df, col("vec_id") % 10 == 0))
        == expected
    )


def test_supports_string_ids_and_labels(spark):
    rows = [
        ("q", [1.0], "cat"),
        ("p", [1.0], "cat"),
        ("b", [0.9], "dog"),
        ("a", [0.9], "dog"),
        ("c", [0.7], "dog"),
    ]
    vectors_df = make_df_from_rows(
        spark, rows, "name string, embedding array<float>, kind string"
    )
    triples_df = HardNegativeMiner().mine(
        vectors_df, col("name") == "q", "kind", "name"
    )
    assert collect_sorted_tuples(triples_df, "positive_id", "rank", "negative_id") == [
        ("p", 1, "a"),
        ("p", 2, "b"),
    ]


def test_empty_input_returns_no_triples_and_overflow_raises(spark):
    assert (
        HardNegativeMiner()
        .mine(make_df_from_rows(spark, [], VECTORS_SCHEMA), lit(True))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="overflow"):
        HardNegativeMiner().mine(
            make_df_from_rows(spark, [(0, [-1e30], 0)], VECTORS_SCHEMA), lit(True)
        )
