"""Tests for near-duplicate clustering against an all-pairs comparison on small synthetic corpora."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallywick.llm import linking
from tallywick.llm.linking import link_within_groups, connected_components
from tallywick.llm.near_duplicates import NearDuplicateDetector
from tallywick.llm.probminhash import (
    probability_jaccard,
    pairwise_weight_overlap,
    compute_signatures,
)
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets
from tallywick.llm.words import mix64
from tallywick.operators.joins import BROADCAST_CONFIG_KEY
from tallywick.session import session_settings
from tests.llm.texts import (
    replace_random_words,
    reference_shingles,
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_probability_jaccard(a: dict, b: dict) -> float:
    pair_counts = Counter((a.get(key, 0), b.get(key, 0)) for key in a.keys() | b.keys())
    return sum(
        count
        / sum(
            other_count * max(u / x, v / y)
            for (u, v), other_count in pair_counts.items()
        )
        for (x, y), count in pair_counts.items()
        if x and y
    )


def find_component_min_ids(nodes, edges) -> dict:
    min_ids = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in pending_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


@pytest.mark.parametrize("size", [1, 3, 40, 3000])
def test_signatures_estimate_probability_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    rows = [
        np.sort(mix64(np.arange(start, start + size, dtype=np.uint64)))
        for start in (1, 1 + size // 3)
    ]
    elements = RaggedArray(
        np.concatenate(rows), lengths_to_offsets(np.array([size, size]))
    )
    weights = RaggedArray(rng.choice([1.0, 2.0, 9.0], 2 * size), elements.offsets)
    expected = brute_force_probability_jaccard(
        *(dict(zip(elements[row].tolist(), weights[row])) for row in (0, 1))
    )
    assert probability_jaccard(
        rows[0], weights[0], rows[1], weights[1]
    ) == pytest.approx(expected)
    signature_a, signature_b = compute_signatures(elements, weights.values, 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    assert (
        compute_signatures(
            RaggedArray(rows[1], elements.offsets[:2]), 4 * weights[1], 4096
        )
        == signature_b
    ).all()
    overlap = pairwise_weight_overlap(elements, weights.values)
    assert 1 / (1 / overlap[0, 1] + 1 / overlap[1, 0] - 1) >= expected - 1e-5


@pytest.mark.parametrize("block_members", [1024, 8])
def test_classes_match_connected_components_of_similar_pairs(spark, block_members):
    base_text = make_text(1, 200)
    passage = make_text(2, 90)
    texts = [replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(70)]
    texts += [f"{passage} {make_text(seed, 4 + seed % 40)}" for seed in range(100, 150)]
    texts += [make_text(3, 200)] + [
        f"{make_text(4, 100)}{' so so so so so' * repeats}" for repeats in (0, 1, 40)
    ]
    for seed in range(200, 212):
        texts.append(replace_random_words(texts[-1 if seed > 200 else -4], seed, 3))
    random.Random(0).shuffle(texts)
    shingle_weights = [
        {
            shingle: 1 + math.log(count)
            for shingle, count in Counter(reference_shingles(text)).items()
        }
        for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if brute_force_probability_jaccard(shingle_weights[a], shingle_weights[b])
        >= 0.8
    ]
    expected = find_component_min_ids(range(len(texts)), edges)
    class_sizes = Counter(expected.values())
    assert 20 < len(class_sizes) < 100
    classes_df = NearDuplicateDetector(block_members=block_members).classes(
        table(spark, enumerate(texts))
    )
    assert collect_sorted_tuples(classes_df) == [
        (doc_id, class_id, class_sizes[class_id])
        for doc_id, class_id in expected.items()
    ]


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    long_text = make_text(5, 200_000)
    shared_prefix_text = f"{long_text[: len(long_text) // 2]} {make_text(6, 100_000)}"
    rows = [
        (None, "One, two!"),
        (7, "one two"),
        (7, "one two"),
        (7, "three"),
        (None, "four"),
        (3, None),
        (2, ""),
    ]
    rows += [
        (4, "?!"),
        (5, "?!"),
        (6, "..."),
        (9, long_text),
        (8, replace_random_words(long_text, 0, 50)),
        (10, shared_prefix_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "key", "_key", "node", "digest"
    )
    deduplicated_df = NearDuplicateDetector().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[i] for i in (4, 6, 7, 9, 1, 3, 11, 12)
    ]


def test_empty_input_returns_no_classes(spark):
    assert NearDuplicateDetector().classes(table(spark, [])).collect() == []


def test_links_large_duplicate_group_with_bounded_tiles_and_linear_edge_count(spark):
    def make_match_all(payloads):
        assert len(payloads) < 300
        return lambda member, candidates: candidates

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "X'00' AS payload"
    )
    edges_df = link_within_groups(members_df, make_match_all, block_members=128)
    assert edges_df.count() < 6000
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 5000)
    ]


def test_comparison_cost_is_linear_for_highly_overlapping_texts(spark, monkeypatch):
    member_counts = []
    original_link_tiles = linking._link_tiles

    def spy_link_tiles(members_df, *args, **kwargs):
        member_counts.append(members_df.count())
        return original_link_tiles(members_df, *args, **kwargs)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    texts = [
        f"{make_text(0, 170)} {make_text(seed, 30 if seed % 2 else 70)}"
        for seed in range(1, 1_201)
    ]
    texts += [f"{text} more" for text in texts[:5]]
    classes_df = NearDuplicateDetector(block_members=16).classes(
        table(spark, enumerate(texts))
    )
    assert collect_sorted_tuples(
        classes_df.where("doc_id != class_id"), "doc_id", "class_id"
    ) == [(1_200 + n, n) for n in range(5)]
    # Comparing all block pairs would replicate each text 75 times in each of its buckets and in its family.
    assert sum(member_counts) < 40 * len(texts)


def test_connected_components_on_shuffled_path_graphs(spark):
    nodes = random.Random(3).sample(range(-30, 30), 60)
    edges = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i % 20]
    expected = sorted(
        pair
        for pair in find_component_min_ids(nodes, edges).items()
        if pair[0] != pair[1]
    )
    assert (
        collect_sorted_tuples(
            connected_components(table(spark, [*edges, (5, 5)], "node long, root long"))
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 128])
def test_deduplicates_with_saturated_or_disabled_bloom_filter(spark, broadcast_bytes):
    originals = [(doc_id, make_text(doc_id, 200)) for doc_id in range(200)]
    duplicates = [
        (1000 + doc_id, replace_random_words(text, doc_id, doc_id % 2))
        for doc_id, text in originals[:60]
    ]
    with session_settings(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        assert (
            collect_sorted_tuples(
                NearDuplicateDetector().drop(
                    table(spark, [*duplicates, *originals, *originals[-5:]])
                )
            )
            == originals
        )
