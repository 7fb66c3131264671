"""Toxic span detection with a conditional random field (CRF), and document-level toxicity scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywick.llm.chain import BinaryChainCRF
from tallywick.llm.frames import map_texts, iter_text_slices, with_struct_fields
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets
from tallywick.llm.training import Calibration, LabelledSample
from tallywick.llm.words import TokenizedTexts, shingles, row_value_counts

_RESULT_SCHEMA = "toxic_words double, score double, toxic_spans array<struct<start: long, end: long>>"
_STEM_BYTES = 6
_MIN_PRECISION = 0.4
_SKETCH_SHINGLES = 16


@dataclass(frozen=True)
class ToxicSpanTagger:
    chain: BinaryChainCRF
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        max_rows: int = 4000,
        max_bytes: int = 4 << 20,
        min_evidence: float | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicSpanTagger:
        """Fit the tagger on a sample capped at ``max_rows`` texts and ``max_bytes`` per class.

        Labels are per document, but the CRF trains on word-level labels. A word in a toxic document is labelled
        toxic if it or its stem is associated with toxic documents by a log-likelihood ratio of at least
        ``min_evidence``. Larger samples have more words that could pass by chance, so the default for n texts is
        ln(1.5 n).

        If a class is missing, every text is scored with the smoothed positive rate, or 0.5 if there are no labels.
        A document labelled both 0 and 1 is used as an example of both classes.
        """
        sample = LabelledSample.draw(
            docs, labels, label_column, max_rows, max_bytes, id_column, text_column
        )
        return cls.from_sample(sample, min_evidence)

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, min_evidence: float | None = None
    ) -> ToxicSpanTagger:
        if min_evidence is None:
            min_evidence = np.log(1.5 * max(len(sample.texts), 1))
        texts = pa.array(sample.texts, pa.string())
        batches = [
            _extract_features(TokenizedTexts.normalised(texts[rows]))
            for rows in iter_text_slices(texts)
        ]
        lengths = np.concatenate([batch.lengths() for batch in batches])
        features = RaggedArray(
            np.concatenate([batch.values for batch in batches]),
            lengths_to_offsets(lengths),
        )
        toxic_features = (
            _select_toxic_features(features, sample, min_evidence)
            if sample.has_both_classes()
            else features.values[:0]
        )
        crf = BinaryChainCRF.fit(
            features,
            np.isin(features.values, toxic_features).any(axis=1)
            & (sample.labels == 1)[features.owners()],
        )
        expected_counts = np.bincount(
            features.owners(), crf.marginals(features), len(features)
        )
        return cls(
            crf,
            Calibration.fit(_calibration_features(expected_counts, lengths), sample),
        )

    def tag(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``toxic_words``, ``score``, ``predicted`` and ``toxic_spans`` columns without a shuffle.

        ``toxic_words`` is the sum of the words' marginal probabilities. ``score`` (0 to 1) is calibrated from that
        sum and the text length, and ``predicted`` is 1 when the score is at least 0.5. Spans are runs of words with
        a marginal probability above 0.5, given as half-open ``[start, end)`` code point offsets.

        Null or empty texts have no spans and are scored as having no toxic words. Identical texts get identical
        scores, texts are never truncated, and empty input produces empty output. The new columns overwrite input
        columns with the same names; all other columns are preserved.
        """
        tagged = with_struct_fields(
            docs, map_texts(text_column, self._tag, _RESULT_SCHEMA)
        )
        return tagged.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _tag(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.normalised(texts)
        marginals = self.chain.marginals(_extract_features(tokens))
        doc_indices = tokens.hashes.owners()
        expected_counts = np.bincount(doc_indices, marginals, len(texts)).astype(float)
        scores = self.calibration(
            _calibration_features(expected_counts, tokens.hashes.lengths())
        )
        spans = _build_toxic_spans(tokens, doc_indices, np.flatnonzero(marginals > 0.5))
        return pa.StructArray.from_arrays(
            [expected_counts, scores, spans], ["toxic_words", "score", "toxic_spans"]
        )


def _extract_features(tokens: TokenizedTexts) -> RaggedArray:
    """Return each token's word and stem hashes. Stems let the CRF generalise to unseen forms of a toxic word."""
    return RaggedArray(
        np.stack([tokens.hashes.values, tokens.prefix_hashes(_STEM_BYTES)]).T,
        tokens.hashes.offsets,
    )


def _select_toxic_features(
    features: RaggedArray, sample: LabelledSample, min_evidence: float
) -> np.ndarray:
    """Select features associated with toxic documents, by precision and log-likelihood ratio (Dunning, 1993)."""
    dedup_mask = _near_dedup_mask(
        RaggedArray(features.values[:, 0], features.offsets), sample.labels
    )
    distinct = row_value_counts(
        RaggedArray(
            features.values.ravel(), features.offsets * features.values.shape[1]
        )
    )[0]
    vocabulary, feature_ids = np.unique(distinct.values, return_inverse=True)
    class_masks = np.array([dedup_mask & (sample.labels == label) for label in (0, 1)])
    doc_freqs = np.array(
        [np.bincount(feature_ids, mask[distinct.owners()]) for mask in class_masks]
    )
    class_sizes = class_masks.sum(axis=1, keepdims=True)
    expected_freqs = (
        np.maximum(doc_freqs.sum(axis=0), 1) * class_sizes / class_sizes.sum()
    )
    log_likelihood_ratio = (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected_freqs)
    ).sum(axis=0)
    p_clean, p_toxic = doc_freqs / class_sizes * [[1 - sample.prior], [sample.prior]]
    is_predictive = (doc_freqs[1] > expected_freqs[1]) & (
        p_toxic >= _MIN_PRECISION * (p_clean + p_toxic)
    )
    return vocabulary[is_predictive & (log_likelihood_ratio >= min_evidence)]


def _near_dedup_mask(word_hashes: RaggedArray, labels: np.ndarray) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of earlier texts with the same label.

    Counting duplicates would make every rare word in a toxic text look predictive.
    """
    shingle_sets = row_value_counts(shingles(word_hashes))[0]
    seen = (set(), set())
    is_original = []
    for row, label in enumerate(labels):
        sketch = set(shingle_sets[row][:_SKETCH_SHINGLES].tolist())
        is_original.append(2 * len(sketch & seen[label]) <= len(sketch))
        seen[label].update(sketch)
    return np.array(is_original)


def _calibration_features(
    expected_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return log-scaled toxic word counts and text lengths. Length accounts for false positives in long texts."""
    return np.column_stack([np.log1p(expected_counts), np.log1p(lengths / 1000)])


def _build_toxic_spans(
    tokens: TokenizedTexts, doc_indices: np.ndarray, toxic_indices: np.ndarray
) -> pa.Array:
    """Merge consecutive toxic tokens into spans. Lowercasing preserves the original code point offsets."""
    is_boundary = np.ones(len(toxic_indices) + 1, dtype=bool)
    is_boundary[1:-1] = (np.diff(toxic_indices) > 1) | (
        np.diff(doc_indices[toxic_indices]) > 0
    )
    first_tokens = toxic_indices[is_boundary[:-1]]
    last_tokens = toxic_indices[is_boundary[1:]]
    byte_offsets = np.stack(
        [
            tokens.text.offsets[doc_indices[first_tokens]],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
    )
    doc_starts, starts, ends = byte_offsets - np.searchsorted(
        tokens.continuation_bytes(), byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_tokens, tokens.hashes.offsets).astype(np.int32), spans
    )
