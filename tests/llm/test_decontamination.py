"""Tests for benchmark decontamination against brute-force containment over synthetic items and documents."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import size

from tallywick.llm import containment_join
from tallywick.llm.decontamination import BenchmarkSearch
from tallywick.session import stored
from tests.llm.texts import (
    replace_random_words,
    reference_shingles,
    reference_words,
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("index_bytes", [1 << 20, 12_000])
def test_search_matches_all_pairs_comparison(spark, index_bytes):
    items = [
        (item_id, make_text(item_id, num_words))
        for item_id, num_words in enumerate([5, 6, 9, 20, 21, 36, 37, 70, 130, 600] * 4)
    ]
    texts = [
        f"{make_text(1000 + item_id, 37 * item_id)} {replace_random_words(text, item_id, edits).upper()}, {make_text(2000 + item_id, 5 * edits)}"
        for item_id, text in items
        for edits in (0, 1, 4)
    ]
    texts += [
        f"{make_text(3000, 300_000)} {items[2][1]}\n{items[7][1]}",
        make_text(3001, 5000),
    ]
    items.append((40, "so tu " * 50_000))
    item_words = items[8][1].split()
    texts += [
        f" {make_text(3002, 700)} ".join(
            " ".join(item_words[start : start + 8]) for start in range(0, 130, 4)
        )
    ]
    texts += [f"{make_text(3003, 300)} so tu so tu so tu", items[0][1], items[0][1]]
    item_shingles = {item_id: set(reference_shingles(text)) for item_id, text in items}
    expected = []
    for doc_id, doc_shingles in enumerate(
        set(reference_shingles(text)) for text in texts
    ):
        containment = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles.items()
        }
        expected.append(
            (doc_id, [pair for pair in containment.items() if pair[1] >= 0.8])
        )
    marked_df = BenchmarkSearch(index_bytes=index_bytes).mark(
        table(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA)
    )
    assert [
        (doc_id, list(map(tuple, leaks)))
        for doc_id, leaks in collect_sorted_tuples(marked_df, "doc_id", "leaks")
    ] == expected
    assert 41 < sum(bool(leaks) for _, leaks in expected) < 100


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_short_items_are_found_inside_longer_documents(spark, index_bytes):
    items = [
        make_text(item_id, num_words)
        for item_id, num_words in enumerate([1, 2, 3, 4, 5] * 2)
    ] + ["red fox", "Red, fox!"]
    texts = [
        f"{make_text(100 + item_id, 9 * item_id)} {item.upper()}, {make_text(200, 9)}"
        for item_id, item in enumerate(items)
    ]
    texts += [
        "ends in red",
        "fox begins",
        "red",
        "",
        "red foxes",
        "fox red",
        "red fox " * 3,
        *items,
    ]
    item_ngrams = [tuple(reference_words(item)) for item in items]
    expected = [
        (
            doc_id,
            [
                (item_id, 1.0)
                for item_id, item in enumerate(item_ngrams)
                if item in reference_shingles(text, len(item))
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    search = BenchmarkSearch(index_bytes=index_bytes)
    marked_df = search.mark(
        table(spark, enumerate(texts)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert [
        (doc_id, list(map(tuple, leaks)))
        for doc_id, leaks in collect_sorted_tuples(marked_df, "doc_id", "leaks")
    ] == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 0])
def test_drop_preserves_clean_null_empty_and_duplicate_rows(spark, index_bytes):
    item = make_text(1, 20)
    items_df = table(
        spark,
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "ba ce")],
        ITEMS_SCHEMA,
    )
    head, tail = item[:40], item[40:]
    clean_rows = [
        (None, "di ba fo ce gu ki"),
        (1, None),
        (2, ""),
        (3, head),
        (3, head),
        (4, tail),
    ]
    contaminated_rows = [
        (None, item),
        (3, f"so {item}"),
        (5, "Ba, ce!"),
        (None, "di ba ce fo gu ki"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*clean_rows, *contaminated_rows]), "leaks", "_leaks"
    )
    decontaminated_df = BenchmarkSearch(index_bytes=index_bytes).drop(docs_df, items_df)
    assert decontaminated_df.columns == docs_df.columns and collect_sorted_tuples(
        decontaminated_df
    ) == [(*row, "leaks", "_leaks") for row in clean_rows]


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = table(spark, [(1, make_text(1))])
    items_df = table(spark, [(1, make_text(1))], ITEMS_SCHEMA)
    assert collect_sorted_tuples(
        BenchmarkSearch().mark(docs_df, items_df.limit(0)), "leaks"
    ) == [([],)]
    assert BenchmarkSearch().mark(docs_df.limit(0), items_df).collect() == []
    join_search = BenchmarkSearch(index_bytes=0)
    assert collect_sorted_tuples(
        join_search.mark(docs_df, table(spark, [(1, None), (2, "?")], ITEMS_SCHEMA)),
        "leaks",
    ) == [([],)]
    assert join_search.mark(docs_df.limit(0), items_df).collect() == []


def test_search_handles_unspaced_scripts_and_respects_min_item_words(spark):
    # A synthetic question, quoted in the middle of a sentence.
    items_df = table(spark, [(0, "哪一条河流经这座城市"), (1, "Yes.")], ITEMS_SCHEMA)
    docs_df = table(
        spark,
        [
            (0, "老师问我们哪一条河流经这座城市的北部"),
            (1, "这座城市没有河"),
            (2, f"{make_text(1)} yes"),
        ],
    )
    assert collect_sorted_tuples(
        BenchmarkSearch().mark(docs_df, items_df), "doc_id", "leaks.item_id"
    ) == [(0, [0]), (1, []), (2, [1])]
    assert collect_sorted_tuples(
        BenchmarkSearch(min_item_words=5).drop(docs_df, items_df), "doc_id"
    ) == [(1,), (2,)]


def test_document_scan_count_does_not_grow_with_benchmark_size(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = table(
        spark,
        [
            (doc_id, f"{make_text(9000 + doc_id, 50)} {make_text(10 * doc_id, 30)}")
            for doc_id in range(20)
        ],
    )
    docs_df = docs_df.mapInArrow(count_rows_read, docs_df.schema)
    scan_counts = []
    for num_items in (20, 2000):
        items_df = table(
            spark,
            [(item_id, make_text(item_id, 30)) for item_id in range(num_items)],
            ITEMS_SCHEMA,
        )
        rows_read_before = rows_read.value
        actual = collect_sorted_tuples(
            BenchmarkSearch(index_bytes=1000).mark(docs_df, items_df),
            "doc_id",
            "leaks.item_id",
        )
        assert actual == [
            (doc_id, [10 * doc_id] if 10 * doc_id < num_items else [])
            for doc_id in range(20)
        ]
        scan_counts.append((rows_read.value - rows_read_before) / 20)
    assert scan_counts[0] == scan_counts[1] <= 3


@pytest.mark.parametrize("template_words", [20, 70])
def test_shared_template_does_not_cause_candidate_pair_explosion(
    spark, monkeypatch, nothing_fits_a_broadcast, template_words
):
    stored_dfs = {}
    monkeypatch.setattr(
        containment_join,
        "stored",
        lambda df, label: stored_dfs.setdefault(label, stored(df, label)),
    )
    template = make_text(1, template_words)
    items_df = table(
        spark,
        [
            (item_id, f"{template} {make_text(100 + item_id, 25)}")
            for item_id in range(300)
        ],
        ITEMS_SCHEMA,
    )
    texts = [
        f"{make_text(2000 + doc_id, 40)} {template} {make_text(100 + 30 * doc_id, 25)}"
        for doc_id in range(60)
    ]
    marked_df = BenchmarkSearch(index_bytes=0).mark(
        table(spark, enumerate(texts)), items_df
    )
    assert collect_sorted_tuples(
        marked_df.where(size("leaks") > 0), "doc_id", "leaks.item_id"
    ) == [(n, [30 * n]) for n in range(10)]
    assert stored_dfs["candidates"].count() < 3 * len(texts)
