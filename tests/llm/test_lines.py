"""Tests for line removal and quality rules on small synthetic documents."""

from __future__ import annotations

import duckdb

from tallywick.llm.jobs import equivalent_sql, quality_rule_verdicts
from tallywick.llm.lines import drop_repeated_lines, strip_host_boilerplate
from tallywick.llm.text_measures import (
    MEASURES,
    is_short_or_repetitive,
    with_text_measures,
)
from tests.llm.texts import (
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_drops_lines_whose_normalised_key_reaches_min_documents(
    spark, nothing_fits_a_broadcast
):
    rows = [
        (1, "Menu\nown\n\nMENU\ntwice\nÉté"),
        (2, "\t menu\x0b\r\n\ntwice\ntwice\nété\n"),
        (3, "mEnU"),
        (4, "\n\xa0menu\nÉTé"),
    ]
    assert collect_sorted_tuples(
        drop_repeated_lines(table(spark, rows), min_documents=3)
    ) == [
        (1, "own\n\ntwice\nÉté", 6, 2),
        (2, "\ntwice\ntwice\nété\n", 6, 1),
        (3, "", 1, 1),
        (4, "\n\xa0menu\nÉTé", 3, 0),
    ]


def test_line_removal_handles_edge_case_rows(spark):
    long_text = "\n".join(f"all\n{i}" for i in range(50_000))
    rows = [
        (None, "all\na"),
        (None, "all\nb"),
        *[(1, "c\nall")] * 2,
        (1, "c"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows),
        "key",
        "_key",
        "_found",
        "_lines",
        "position",
        "a.b",
        "N_LINES",
    )
    result_df = drop_repeated_lines(docs_df, min_documents=3)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (None, "a", 2, 1),
        (None, "b", 2, 1),
        (1, "c", 1, 0),
        (1, "c", 2, 1),
        (1, "c", 2, 1),
        (2, "", 1, 0),
        (3, "", 1, 0),
        (4, long_text.replace("all\n", ""), 100_000, 50_000),
    ]
    assert {row[2:8] for row in collect_sorted_tuples(result_df)} == {
        ("key", "_key", "_found", "_lines", "position", "a.b")
    }


def test_detects_boilerplate_per_host(spark):
    notice = "Copyright {}  Example Press. All rights are reserved by the publisher."
    rows = [
        (doc_id, f"{make_text(doc_id)}\n{notice.format(2000 + doc_id)}", None)
        for doc_id in range(3)
    ]
    rows += [
        (3, f"{notice.format(1).upper()}\n{'x' * 60}", None),
        (4, notice.format(1), "other"),
    ]
    rows += [(5, notice.format(1), "twin")] * 4 + [(6, None, None), (None, "", "other")]
    docs_df = with_conflicting_columns(
        table(spark, rows, SOURCED_DOCS_SCHEMA), "host", "_size", "depleted"
    )
    result_df = strip_host_boilerplate(docs_df, max_documents=3)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_dropped", "depleted", "_size"
    ) == [
        (None, "", 0, True, "_size"),
        *[(doc_id, make_text(doc_id), 1, False, "_size") for doc_id in range(3)],
        (3, "x" * 60, 1, True, "_size"),
        (4, notice.format(1), 0, False, "_size"),
        *[(5, notice.format(1), 0, False, "_size")] * 4,
        (6, "", 0, True, "_size"),
    ]


def test_boilerplate_must_also_exceed_max_host_share(spark):
    rows = [
        (doc_id, "half" if doc_id < 3 else make_text(doc_id, 100_000), "big")
        for doc_id in range(6)
    ]
    rows += [(doc_id, "half", "small") for doc_id in range(10, 13)]
    result_df = strip_host_boilerplate(
        table(spark, rows, SOURCED_DOCS_SCHEMA), max_documents=2, max_host_share=0.5
    )
    assert collect_sorted_tuples(result_df.where("n_dropped > 0"), "doc_id") == [
        (10,),
        (11,),
        (12,),
    ]


def test_boilerplate_threshold_is_independent_of_host_size(spark, tmp_path):
    texts = [make_text(1, 80)] * 10 + [make_text(2, 80)] * 6 + [make_text(3, 80)] * 5
    texts += [""] * (20_000 - len(texts))
    docs_df = table(
        spark,
        [(doc_id, text, "big") for doc_id, text in enumerate(texts)],
        SOURCED_DOCS_SCHEMA,
    )
    docs_df = docs_df.selectExpr("*", "'en' AS lang", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, int(doc_id < 16), 16 <= doc_id < 21) for doc_id in range(20_000)
    ]
    assert (
        collect_sorted_tuples(
            quality_rule_verdicts(spark, str(tmp_path)), "doc_id", "n_dropped", "kept"
        )
        == expected
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        sql_result = conn.sql(equivalent_sql("quality_rule_verdicts"))
        assert (
            sorted(sql_result.select("doc_id, n_dropped, kept").fetchall()) == expected
        )


def test_text_measures_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d a b c"),
        (2, "x x x x"),
        (3, "é|#\n \né|#\n \né|# \n<\xa0>"),
        (4, None),
        (4, ""),
    ]
    rows += [(None, "a b"), (5, " ".join(map(str, range(200_000))))]
    measures_df = with_text_measures(
        with_conflicting_columns(table(spark, rows), "_fields", "n_words")
    )
    assert collect_sorted_tuples(
        measures_df.withColumn("failed", is_short_or_repetitive()),
        "doc_id",
        *MEASURES,
        "failed",
    ) == [
        (None, 2, 2, 0, 0, 0, True),
        (1, 7, 7, 0, 0, 6, True),
        (2, 4, 4, 0, 0, 4, True),
        (3, 4, 12, 8, 1, 0, True),
        (4, 0, 0, 0, 0, 0, True),
        (4, 0, 0, 0, 0, 0, True),
        (5, 200_000, 1_088_890, 0, 0, 0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], SOURCED_DOCS_SCHEMA)
    assert (
        drop_repeated_lines(docs_df).collect()
        == strip_host_boilerplate(with_text_measures(docs_df)).collect()
        == []
    )
