"""Test substring deduplication against a brute-force set of word windows. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywick.llm.substrings import SubstringDeduplicator
from tallywick.llm.suffix_groups import PrefixPartitioner, WordWindows
from tallywick.llm.suffix_tree import Subtree
from tests.llm.texts import (
    replace_random_words,
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_remove_substrings(rows, window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = (
            list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", text or "")),
            set(),
        )
        for start in range(len(words) - window_size + 1):
            window = tuple(word[1] for word in words[start : start + window_size])
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        leading_whitespace = (text or "")[: words[0].start() if words else None]
        cleaned_text = leading_whitespace + "".join(
            word[0] for pos, word in enumerate(words) if pos not in removed
        )
        starts, ends = (
            [pos for pos in sorted(removed) if pos + step not in removed]
            for step in (-1, 1)
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(words),
            len(removed),
            [(start, end + 1) for start, end in zip(starts, ends)],
        )
    return sorted(
        (results[row] for row in rows), key=lambda row: (row[0] is not None, row[0])
    )


@given(st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_internal_nodes_are_right_maximal_repeats(words):
    starts = np.arange(len(words))
    successors = defaultdict(list)
    for start in starts:
        for end in range(start + 1, len(words) + 1):
            successors[tuple(words[start:end])].append(
                words[end] if end < len(words) else None
            )
    tree = Subtree.build(pa.array(words), starts, len(words) - starts)
    paths = {}
    for start, node in enumerate(tree.leaf_parent):
        while node:
            path = tuple(words[start : start + tree.depth[node]])
            assert paths.setdefault(node, path) == path
            node = tree.parent[node]
    assert sorted(paths.values()) == sorted(
        path for path, next_words in successors.items() if len(set(next_words)) > 1
    )


@pytest.mark.parametrize(
    ("size", "group_words"), [(20, 1 << 20), (20, 400), (7, 64), (2, 2_000), (1, 2_000)]
)
def test_removes_all_but_first_occurrence(spark, size, group_words):
    rng = random.Random(size)
    passage = make_text(900, 60)
    texts = [
        None,
        "",
        " \n ",
        make_text(1, size),
        make_text(1, size),
        make_text(2, size - 1),
        make_text(2, size - 1),
        "la " * 300,
    ]
    texts += [
        f"{make_text(seed, 30)}\n\t{passage}  {make_text(-seed, 9)}\r\n"
        for seed in range(10, 40)
    ]
    texts += [replace_random_words(passage, seed, 2) for seed in range(20)] + [
        passage.upper(),
        passage.replace(" ", " "),
    ]
    texts += [
        " ".join(rng.choices(["é", "é", "é", "é", "é", "語"], k=150)) for _ in range(10)
    ]
    texts += [f" {make_text(3, 25)}\x0b" * 4, passage.replace(" ", "\x0c ")]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (None, f"{make_text(4)} {passage}"),
        (999, make_text(4)),
    ]
    rows += rows[10:20] * 3
    rng.shuffle(rows)
    assert collect_sorted_tuples(
        SubstringDeduplicator(size, group_words).remove(table(spark, rows))
    ) == brute_force_remove_substrings(rows, size)


def test_scans_entire_long_text_and_preserves_other_columns(spark):
    text = make_text(5, 300_000)
    rows = [
        ("b", f"{text} {make_text(6, 20)}"),
        ("a", make_text(6, 20)),
        ("c", " ".join(text.split()[-30:])),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "name string, body string"),
        "text",
        "key",
        "_found",
        "n_words",
        "a.b",
    )
    cleaned_df = SubstringDeduplicator(
        group_words=50_000, id_column="name", text_column="body"
    ).remove(docs_df)
    expected = [("a", rows[1][1], 20), ("b", f"{text} ", 300_020), ("c", "", 30)]
    assert collect_sorted_tuples(cleaned_df, "name", "body", "n_words") == expected
    assert set(collect_sorted_tuples(cleaned_df, "text", "key", "_found", "`a.b`")) == {
        ("text", "key", "_found", "a.b")
    }


def test_deduplicates_across_distinct_rows_with_same_id(spark):
    rows = [(1, f"{make_text(1, 20)} x"), (1, f"{make_text(1, 20)} y")]
    assert collect_sorted_tuples(
        SubstringDeduplicator().remove(table(spark, rows)), "n_removed"
    ) == [(0,), (20,)]


def test_empty_input_returns_no_rows(spark):
    assert SubstringDeduplicator().remove(table(spark, [])).collect() == []


@pytest.mark.parametrize("most_listed", [1 << 20, 50])
def test_group_size_is_bounded_under_skew(spark, monkeypatch, most_listed):
    monkeypatch.setattr(
        "tallywick.llm.suffix_groups._MOST_CROWDED_PREFIXES", most_listed
    )
    # A repeated passage, a repeated word and a phrase interleaved with unique words each make up 25% of the corpus.
    phrases = [
        " ".join(f"{make_text(7, 9)} x{seed}x{part}" for part in range(6))
        for seed in range(2_000)
    ]
    texts = (
        [make_text(0, 60), "la " * 60] * 2_000
        + phrases
        + [make_text(seed, 60) for seed in range(2_000)]
    )
    partitioner = PrefixPartitioner.fit(table(spark, enumerate(texts)), 20, 8_000)
    groups, _ = partitioner.place(
        WordWindows.of(pa.array(texts), 20), 1_000 * np.arange(len(texts))
    )
    assert len(groups) == 41 * len(texts) and np.bincount(groups).max() < 2 * 8_000
    assert len(partitioner.crowded) <= most_listed
