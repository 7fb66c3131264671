"""Tests for the quality classifier and the toxicity tagger. All texts and insults are synthetic."""

from __future__ import annotations

from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import zstandard
from numpy.testing import assert_allclose

from tallywick.llm.chain import BinaryChainCRF
from tallywick.llm.quality import CompressionClassifier
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets
from tallywick.llm.tables import read_corpus_table
from tallywick.llm.toxicity import ToxicSpanTagger
from tallywick.llm.training import Calibration, LabelledSample
from tallywick.llm.words import TokenizedTexts
from tests.brute_force import sigmoid
from tests.llm.texts import (
    replace_random_words,
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.tables import frame

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def make_low_quality_text(seed: int, num_words: int = 120) -> str:
    return make_text(seed, num_words).upper().replace(" ", "!! $$ ")


def test_sample_respects_size_limits_and_excludes_invalid_rows(spark):
    rows = [(doc_id, make_text(doc_id, 20)) for doc_id in range(60)] + [
        (0, make_text(0, 20)),
        (60, None),
        (None, "x"),
    ]
    label_rows = [(doc_id, int(doc_id < 50), 0) for doc_id in range(61)]
    label_rows += [(None, 1, 0), (99, 1, 0), (1, None, 0), (2, 7, 0)]
    docs_df = table(spark, rows)
    labels_df = table(spark, label_rows, LABELS_SCHEMA)
    sample = LabelledSample.draw(
        docs_df, labels_df, "quality", max_rows=20, max_bytes=10_000
    )
    assert np.bincount(sample.labels).tolist() == [10, 20] and sample.prior == 51 / 63
    assert sample.weights() @ sample.labels == pytest.approx(30 * sample.prior)
    small_sample = LabelledSample.draw(
        docs_df.repartition(5), labels_df, "quality", max_rows=20, max_bytes=400
    )
    assert 400 < sum(len(text.encode()) for text in small_sample.texts) <= 800 and set(
        small_sample.texts
    ) <= set(sample.texts)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * features[:, 0]))).astype(int)
    calibration = Calibration.fit(features, LabelledSample([], labels, labels.mean()))
    assert_allclose([*calibration.slopes, calibration.intercept], [2, -1], atol=0.1)


def test_quality_scoring_uses_full_text_and_handles_null_empty_and_duplicate_rows(
    spark,
):
    rows = [
        (doc_id, make_text(doc_id) if doc_id % 3 else make_low_quality_text(doc_id))
        for doc_id in range(120)
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(120)],
        LABELS_SCHEMA,
    )
    model = CompressionClassifier.fit(table(spark, rows), labels_df)
    test_rows = [
        (1, make_text(500, 200_000)),
        (2, f"{make_text(501, 2_000)} {make_low_quality_text(502, 100_000)}"),
        (3, None),
        (3, ""),
    ]
    test_rows += [(None, make_low_quality_text(503))] * 2
    actual = collect_sorted_tuples(
        model.score(
            with_conflicting_columns(table(spark, test_rows), "score", "_fields")
        ),
        "doc_id",
        "predicted",
        "score",
    )
    assert [row[:2] for row in actual[:4]] == [(None, 0), (None, 0), (1, 1), (2, 0)]
    assert (
        actual[0] == actual[1]
        and actual[4] == actual[5]
        and all(0 <= row[2] <= 1 for row in actual)
    )
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("marks", "prior"), [([], 0.5), ([(1, 1, 1), (2, 1, 1)], 0.75)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, prior):
    docs_df = table(
        spark, [(1, make_text(1)), (2, make_low_quality_text(2)), (3, None)]
    )
    labels_df = table(spark, marks, LABELS_SCHEMA)
    for scored_df in (
        CompressionClassifier.fit(docs_df, labels_df).score(docs_df),
        ToxicSpanTagger.fit(docs_df, labels_df).tag(docs_df),
    ):
        assert_allclose(collect_sorted_tuples(scored_df, "score"), prior)


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 0, 7, 2, 5])
    sequences = RaggedArray(
        rng.integers(0, 6, (15, 2)).astype(np.uint64), lengths_to_offsets(lengths)
    )
    crf = BinaryChainCRF(np.arange(4, dtype=np.uint64), rng.normal(size=7))
    expected = []
    for row in np.flatnonzero(lengths):
        emission_scores = (
            crf.weights[np.minimum(sequences[row], 4)].sum(axis=1) + crf.weights[-2]
        )
        tags = np.array(list(product((0, 1), repeat=len(emission_scores))))
        potentials = np.exp(
            tags @ emission_scores
            + crf.weights[-1] * (tags[:, 1:] & tags[:, :-1]).sum(axis=1)
        )
        expected.extend(potentials @ tags / potentials.sum())
    assert_allclose(crf.marginals(sequences), expected)


def test_crf_learns_context_dependent_tags():
    features = np.tile(np.array([0, 1, 2, 0, 0, 2, 0], dtype=np.uint64), 50)[:, None]
    sequences = RaggedArray(features, lengths_to_offsets(np.full(50, 7)))
    tags = np.tile(np.array([0, 1, 1, 0, 0, 0, 0], dtype=bool), 50)
    assert_allclose(
        BinaryChainCRF.fit(sequences, tags).marginals(sequences), tags, atol=0.05
    )


def test_toxic_spans_are_code_point_offsets_into_full_text(spark):
    insults = [
        "grobnik",
        "snarvel",
        "grobnik snarvel",
        "grobnikish",
        "grobniked",
        "grobniker",
        "grobniking",
    ]
    rows = [
        (
            n,
            f"{make_text(n, 40)} {insults[n % 7] * (n % 4 == 0)} {make_text(-n - 1000, 40)}",
        )
        for n in range(240)
    ]
    rows += [
        (n, replace_random_words(make_text(7, 80), n, 1) + " harmless grobnik")
        for n in range(240, 400, 4)
    ]
    model = ToxicSpanTagger.fit(
        table(spark, rows),
        table(spark, [(n, 1, int(n % 4 == 0)) for n, _ in rows], LABELS_SCHEMA),
    )
    long_text = f"{make_text(900, 200_000)} snarvel"
    test_rows = [
        (1, "😀İȺ ba, GROBNIK, snarvel! ce grobniks"),
        (2, long_text),
        (3, f"harmless {make_text(901, 80)}"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*test_rows, (4, None), (4, ""), (None, "grobnik")]),
        "toxic_spans",
        "Predicted",
    )
    actual = collect_sorted_tuples(
        model.tag(docs_df), "doc_id", "toxic_spans", "predicted"
    )
    assert [list(map(tuple, spans)) for _, spans, _ in actual] == [
        [(0, 7)],
        [(8, 24), (29, 37)],
        [(len(long_text) - 7, len(long_text))],
        [],
        [],
        [],
    ]
    assert [row[2] for row in actual if row[0] != 2] == [1, 1, 0, 0, 0]
    assert model.tag(table(spark, [])).collect() == []


def test_document_with_conflicting_labels_is_sampled_in_both_classes(spark):
    labels_df = table(spark, [(1, 0, 0), (1, 1, 0)], LABELS_SCHEMA)
    sample = LabelledSample.draw(
        table(spark, [(1, "tied")]), labels_df, "quality", max_rows=9, max_bytes=99
    )
    assert sample.texts == ["tied", "tied"] and sorted(sample.labels) == [0, 1]


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_conflicting_columns(docs_df, "score", "_fields", "label"), labels_df


def test_quality_scores_match_per_document_compression_reference(corpus):
    model = CompressionClassifier.fit(*corpus)
    compress_low_quality, compress_high_quality = (
        zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        ).compress
        for dictionary in model.dictionaries
    )
    scored_pdf = frame(model.score(corpus[0]), "doc_id")
    for text, actual_gain, score in scored_pdf[
        ["text", "compression_gain", "score"]
    ].to_numpy():
        data = text.encode()
        chunks, shrinkage = [
            data[start : start + 1024] for start in range(0, len(data), 1024)
        ], 100 / (len(data) + 100)
        expected_gain = sum(
            len(compress_low_quality(chunk)) - len(compress_high_quality(chunk))
            for chunk in chunks
        ) / (len(data) + 100)
        margin = (
            model.calibration.slopes
            @ [(1 - shrinkage) * np.arcsinh(100 * expected_gain), shrinkage]
            + model.calibration.intercept
        )
        assert (actual_gain, score) == pytest.approx((expected_gain, sigmoid(margin)))
    assert set(scored_pdf["_fields"]) == {"_fields"} and set(scored_pdf.label) == {
        "label"
    }


def test_toxicity_scores_and_spans_match_forward_backward_reference(corpus):
    model = ToxicSpanTagger.fit(*corpus)
    *emission_weights, bias, transition = model.chain.weights
    weights = dict(zip(model.chain.vocabulary.tolist(), emission_weights))
    transition_factor = np.exp(transition)

    def compute_forward_messages(odds: list[float]) -> list[float]:
        messages = [1.0]
        for word_odds in odds[:-1]:
            messages.append(
                (1 + transition_factor * messages[-1] * word_odds)
                / (1 + messages[-1] * word_odds)
            )
        return messages[: len(odds)]

    tagged_pdf = frame(model.tag(corpus[0]), "doc_id")
    for text, score, spans in tagged_pdf[["text", "score", "toxic_spans"]].to_numpy():
        words, word_matches = TokenizedTexts.normalised(pa.array([text])), list(
            regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
        )
        features = zip(
            words.hashes.values.tolist(),
            words.prefix_hashes(6).tolist(),
            word_matches,
            strict=True,
        )
        odds = np.exp(
            [
                bias + weights.get(word, 0) + weights.get(prefix, 0)
                for word, prefix, _ in features
            ]
        ).tolist()
        marginal_odds = np.prod(
            [
                odds,
                compute_forward_messages(odds),
                compute_forward_messages(odds[::-1])[::-1],
            ],
            axis=0,
        )
        calibration_features = np.log1p(
            [(marginal_odds / (1 + marginal_odds)).sum(), len(word_matches) / 1000]
        )
        toxic_runs = [
            list(run)
            for is_toxic, run in groupby(
                range(len(word_matches)), lambda i: marginal_odds[i] > 1
            )
            if is_toxic
        ]
        assert score == pytest.approx(
            sigmoid(
                model.calibration.slopes @ calibration_features
                + model.calibration.intercept
            )
        )
        assert list(spans) == [
            {"start": word_matches[run[0]].start(), "end": word_matches[run[-1]].end()}
            for run in toxic_runs
        ]
    assert tagged_pdf.toxic_spans.map(len).any() and set(tagged_pdf["_fields"]) == {
        "_fields"
    }
