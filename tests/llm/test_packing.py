"""Tests for sequence packing: compare the plan with brute force and check that token IDs round-trip exactly."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywick.llm.packing import (
    assemble_sequences,
    minimum_slack_plan,
    pack_pieces,
    tokenize_pieces,
)
from tallywick.llm.tokens import read_tokenizer
from tests.llm.texts import (
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@given(st.lists(st.integers(1, 20), max_size=11))
@settings(deadline=None, database=None)
def test_each_sequence_packs_longest_remaining_piece_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for combination, n_sequences in minimum_slack_plan(Counter(lengths), 20):
        for _ in range(n_sequences):
            longest, *others = sorted(remaining.elements(), reverse=True)
            totals = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(combination.elements()) == max(
                total for total in totals if total <= 20
            )
            assert longest in combination and combination <= remaining
            remaining -= combination
    assert not remaining


def test_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    histogram = {length: 10**9 // (length + 50) for length in range(1, 1025)}
    plan = minimum_slack_plan(histogram, 1024)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(plan) < 4096
        and sum(n_sequences for _, n_sequences in plan) < 1.0001 * n_tokens / 1024
    )


def test_packed_sequences_round_trip_every_document(spark):
    rows = [
        (1, make_text(1, 30_000)),
        (2, None),
        (3, ""),
        (4, " a" * 63),
        (5, " a" * 64),
        (None, "é😀"),
    ]
    rows += [(6, "x")] * 2
    rows += [(doc_id, make_text(doc_id, doc_id % 25)) for doc_id in range(10, 90)]
    pieces_df = tokenize_pieces(
        with_conflicting_columns(table(spark, rows), "ids", "length", "id"),
        end_id=2,
        capacity=64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "row", "salt", "offset"), 64
    )
    sequences = {
        sequence_id: np.frombuffer(token_ids, "<u4").tolist()
        for sequence_id, token_ids, _ in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= sum(map(len, sequences.values())) / 64 + 3

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            expected[
                doc_id,
                piece,
                max(end - 64, 0),
                tuple(token_ids[max(end - 64, 0) : end]),
            ] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )


def test_packing_of_tied_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS length"
    )
    baseline_rows, repartitioned_rows = (
        collect_sorted_tuples(pack_pieces(df, 10))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert (
        baseline_rows == repartitioned_rows
        and len({row[3] for row in baseline_rows}) == 1000
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(tokenize_pieces(table(spark, []), end_id=2)).collect() == []
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(
            table(
                spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            10,
        )
