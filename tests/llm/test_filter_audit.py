"""Tests for the filter order audit against a brute-force run of every order on synthetic documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from tallywick.llm import jobs
from tallywick.llm.filter_audit import (
    ExactDuplicateFilter,
    FilterAttribution,
    has_few_words,
)
from tallywick.llm.tables import SCHEMAS
from tests.llm.texts import (
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def get_failed_filters(doc_id, text, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    filter_results = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {name for name, failed in filter_results.items() if failed}


def brute_force_audit(rows, labels) -> list[tuple]:
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    steps, removal_totals = [], Counter()
    for source_key in {source or "" for *_, source in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text or "", rows))
            for doc_id, text, source in rows
            if (source or "") == source_key
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_failed = sum(name in failed for _, failed in docs)
                n_exclusive = sum(failed == {name} for _, failed in docs)
                removed_per_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    n_failed - len(removed_ids),
                    n_exclusive,
                    *removed_per_label,
                )
                steps.append((source_key, "".join(order), step, *counts))
                removal_totals[source_key, name] += len(removed_ids)
    return sorted(
        (*row, removal_totals[row[0], row[1][row[2] - 1]], row[1][row[2] - 1])
        for row in steps
    )


def test_audit_matches_brute_force_for_every_filter_order(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "É" * 49 + "A",
        "😀" * 48 + "A",
        "a b a\x0bA",
        make_text(0, 199),
        make_text(1, 200_000),
    ]
    for seed in range(40):
        text = make_text(seed, rng.choice([20, 200, 300]))
        text = " ".join([text] * rng.choice([1, 1, 3]))
        texts.append(
            (text.title() if seed % 3 == 0 else text) + rng.choice(["", "", " 5%"])
        )
    rows = [
        (doc_id, rng.choice(texts), rng.choice(["a", "a", "b", "", None]))
        for doc_id in range(-5, 150)
    ]
    rows += [
        rows[3],
        rows[70],
        (None, texts[9], "a"),
        (None, "alone", "c"),
        (0, "same id, other text", "b"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in [*range(0, 200, 2), 4, 6, None]
    ]
    table(spark, rows, DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, labels, SCHEMAS["labels"]).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_tuples(
        jobs.filter_order_audit(spark, tmp_path)
    ) == brute_force_audit(rows, labels)


def test_shapley_values_split_each_removal_equally_among_failed_filters(spark):
    rows = [
        (1, "x", "s"),
        (2, "x", "s"),
        (3, "x y z", "s"),
        (4, "x y z", "s"),
        (5, "u v w", "s"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA),
        "id",
        "part",
        "failed",
        "rows",
        "digest1",
        "own",
        "a.b",
    )
    filters = {
        "short": has_few_words("text", 2),
        "copy": ExactDuplicateFilter(),
        "never": lit(None).cast("boolean"),
    }
    attribution = FilterAttribution.of(docs_df, filters)
    shapley_rows = collect_sorted_tuples(attribution.shapley_values().drop("part"))
    assert shapley_rows == [
        ("copy", 2, 1, 1.5),
        ("never", 0, 0, 0),
        ("short", 2, 1, 1.5),
    ]
    assert collect_sorted_tuples(
        attribution.steps([["copy", "short"]]),
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
    ) == [
        ("copy>short", 1, 3, 2, 0),
        ("copy>short", 2, 2, 1, 1),
    ]
    with pytest.raises(ValueError, match="distinct"):
        attribution.steps([["copy", "copy"]])


def test_empty_input_returns_no_steps(spark):
    assert (
        FilterAttribution.of(
            table(spark, [], DOCS_SCHEMA), {"copy": ExactDuplicateFilter()}
        )
        .steps()
        .collect()
        == []
    )


def test_audit_plan_has_no_python_udfs_or_text_shuffle(spark, data_dir, capsys):
    jobs.filter_order_audit(spark, data_dir).explain()
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|text", capsys.readouterr().out
    )
