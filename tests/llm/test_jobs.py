"""Tests for the corpus jobs and pipeline on the sample tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallywick.llm import jobs
from tallywick.llm.tables import SCHEMAS
from tallywick.llm.tokens import read_tokenizer
from tallywick.session import stored
from tests import brute_force as slow
from tests.llm.texts import (
    replace_random_words,
    reference_shingles,
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.tables import assert_same_rows, frame, load, run_duckdb


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    """Copy the sample documents and pages, adding nulls, empty strings and the same text in a third of the rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, text_col, source_col in (
        ("documents", "text", "source"),
        ("pages", "html", "url"),
    ):
        pdf = load(data_dir, name)
        pdf.loc[::3, text_col] = pdf[text_col][7]
        (
            pdf.loc[1::40, text_col],
            pdf.loc[2::40, text_col],
            pdf.loc[::11, source_col],
        ) = (None, "", None)
        pq.write_table(pa.Table.from_pandas(pdf), corpus_dir / f"{name}.parquet")
    for name in ("embeddings", "labels"):
        (corpus_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    return corpus_dir


@pytest.mark.parametrize(
    "job",
    [
        jobs.filter_order_audit,
        jobs.hard_negative_triples,
        jobs.page_archive_audit,
        jobs.quality_rule_verdicts,
        jobs.repeated_line_removal,
        jobs.repeated_passage_removal,
    ],
)
def test_jobs_match_equivalent_sql(spark, rough_dir, job):
    assert_same_rows(
        job(spark, rough_dir).toArrow(),
        run_duckdb(rough_dir, jobs.equivalent_sql(job.__name__)),
    )


def read_sorted_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_line_removal_matches_python_reference(spark, rough_dir):
    rows = read_sorted_rows(rough_dir, "documents", "doc_id", "text")
    lines_by_doc = {doc_id: (text or "").encode().split(b"\n") for doc_id, text in rows}
    doc_freq = Counter(
        line
        for lines in lines_by_doc.values()
        for line in {line.strip().lower() for line in lines} - {b""}
    )
    expected = []
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [line for line in lines if doc_freq[line.strip().lower()] < 10]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                sha256(b"\n".join(kept_lines)).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(jobs.repeated_line_removal(spark, rough_dir)) == expected
    )


def test_archive_audit_matches_python_reference(spark, rough_dir):
    first_id_by_payload, expected = {}, []
    for page_id, page in read_sorted_rows(rough_dir, "pages", "page_id", "html"):
        payload = (page or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted_tuples(jobs.page_archive_audit(spark, rough_dir)) == expected


def test_quality_rule_verdicts_match_python_reference(spark, rough_dir):
    def split_words(text: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    def normalise_line(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(split_words(line))).lower()

    rows = read_sorted_rows(rough_dir, "documents", "doc_id", "source", "text")
    expected = []
    docs = [
        (doc_id, host, text or "", (text or "").split("\n"))
        for doc_id, host, text in rows
    ]
    doc_freq = Counter(
        (host, line)
        for _, host, _, lines in docs
        for line in set(map(normalise_line, lines)) - {""}
    )
    for doc_id, host, text, lines in docs:
        words = split_words(text)
        non_blank_lines = list(filter(split_words, lines))
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeated_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        measures = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(non_blank_lines) - len(set(non_blank_lines)),
        )
        failed = len(words) < 50 or 2 * n_repeated_words > len(words)
        dropped_chars = min(
            len(text),
            sum(
                len(line) + 1
                for line in lines
                if doc_freq[host, normalise_line(line)] > 5
            ),
        )
        expected.append(
            (
                doc_id,
                *measures,
                n_repeated_words,
                failed,
                not failed
                and 2 * dropped_chars <= len(text)
                and len(text) - dropped_chars >= 50,
            )
        )
    assert (
        collect_sorted_tuples(
            jobs.quality_rule_verdicts(spark, rough_dir).drop(
                "n_dropped", "dropped_chars"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "label", "holdout", "least_accuracy", "least_area"),
    [
        (jobs.quality_scores, "quality", (3, 1), 0.97, 0.95),
        (jobs.toxicity_scores, "toxic", (5, 0), 0.93, 0.7),
    ],
)
def test_classifiers_meet_holdout_thresholds_without_label_leakage(
    spark, data_dir, tmp_path, job, label, holdout, least_accuracy, least_area
):
    labels = load(data_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % holdout[0] == holdout[1]
    )
    # Flip the held-out labels so that any leakage into training would change the scores.
    flipped_labels = labels.assign(
        **{label: labels[label].where(~is_held_out, 1 - labels[label])}
    )
    pq.write_table(pa.Table.from_pandas(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    result = frame(job(spark, tmp_path), "doc_id")
    assert result.score.tolist() == frame(job(spark, data_dir), "doc_id").score.tolist()
    test_set = result[result.held_out].merge(labels)
    assert (
        len(result) == len(load(data_dir, "documents"))
        and len(test_set) == is_held_out.sum()
    )
    assert (test_set.predicted == test_set[label]).mean() >= least_accuracy
    assert slow.roc_auc(test_set[label], test_set.score) >= least_area


def test_benchmark_leaks_match_exact_shingle_overlap(spark, data_dir):
    item_shingles = {
        item_id: set(reference_shingles(text))
        for item_id, text in load(data_dir, "benchmark").to_numpy()
    }
    doc_shingles = (
        load(data_dir, "documents")
        .sort_values("doc_id")
        .text.map(lambda text: set(reference_shingles(text)))
    )
    expected = [
        [
            item_id
            for item_id, item in sorted(item_shingles.items())
            if len(item & doc) >= 0.8 * len(item)
        ]
        for doc in doc_shingles
    ]
    result = frame(jobs.benchmark_leaks(spark, data_dir), "doc_id")
    assert any(expected) and list(map(list, result.item_ids)) == expected


def test_main_text_matches_article_element(spark, data_dir):
    def get_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))
            ).split()
        )

    result = frame(jobs.page_main_texts(spark, data_dir), "page_id")
    assert (
        result.text.tolist()
        == load(data_dir, "pages")
        .sort_values("page_id")
        .html.map(get_article_text)
        .tolist()
    )
    assert result.n_chars.tolist() == result.text.str.len().tolist()


def test_packed_pieces_match_tokenizer_ids_and_are_contiguous(spark, data_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    docs = load(data_dir, "documents")
    tokens_by_doc = {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(
            docs.doc_id, tokenizer.encode_batch(docs.text.tolist())
        )
    }
    result = frame(jobs.packed_piece_places(spark, data_dir), "sequence_id", "offset")
    assert result.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for row in result.itertuples():
        token_bytes = b"".join(
            token_id.to_bytes(4, "little")
            for token_id in tokens_by_doc[row.doc_id][
                row.start : row.start + row.length
            ]
        )
        assert row.ids_crc32 == zlib.crc32(token_bytes)
    end_offsets = result.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == result.offset + result.length
    ).all() and end_offsets.max() == 1024
    assert result.sequence_id.nunique() < 1.01 * result.length.sum() / 1024


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic corpus with one case targeting each stage, plus edge-case rows.
    rows = [
        (doc_id, f"{make_text(doc_id)}\n{make_text(999, 12)}") for doc_id in range(60)
    ]
    rows += [
        (doc_id, make_text(doc_id).upper().replace(" ", "!! "))
        for doc_id in range(60, 90)
    ]
    rows += [
        (90, replace_random_words(make_text(1), 0, 1)),
        (91, f"{make_text(91)} {make_text(998, 30)}"),
        (None, make_text(92)),
        (2, rows[2][1]),
    ]
    rows += [(93, make_text(93, 100_000)), (94, None), (95, "")]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(85)]
    table(spark, labels, SCHEMAS["labels"]).write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [(0, make_text(998, 30))], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = table(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    docs_df = input_df = with_conflicting_columns(
        docs_df, "score", "predicted", "n_lines", "row", "a.b"
    )

    removed_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs_df = set(collect_sorted_tuples(docs_df, "doc_id")), stored(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert docs_df.dtypes == input_df.dtypes
        removed_per_stage.append(
            {
                doc_id
                for (doc_id,) in ids_before
                - set(collect_sorted_tuples(docs_df, "doc_id"))
            }
            - {94, 95}
        )
    assert removed_per_stage == [set(range(60, 90)), set(), {90}, {91}]
    assert collect_sorted_tuples(
        docs_df.where("doc_id = 2"), "text", "n_chars", "score"
    ) == [(make_text(2), len(make_text(2)), "score")]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert collect_sorted_tuples(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
