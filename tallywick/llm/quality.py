"""Text quality classification that compares compressed sizes under two Zstandard dictionaries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywick.llm.frames import map_texts, with_struct_fields
from tallywick.llm.training import Calibration, LabelledSample

_COMPRESSION_LEVEL = 3
_FOLDS = 5
# Compress in chunks, because a dictionary only helps until the compressor has enough history from the text itself.
_CHUNK_BYTES = 1024
# Added to the text size so that saving a few bytes on a very short text does not count as strong evidence.
_SMOOTHING_BYTES = 100


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier with two ``dictionaries``, trained on low-quality (0) and high-quality (1) text."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_rows: int = 4000,
        max_bytes: int = 4 << 20,
        dictionary_bytes: int = 32 << 10,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> CompressionClassifier:
        """Fit the classifier on a sample of at most ``max_rows`` texts and ``max_bytes`` per label.

        Calibration uses out-of-fold compression gains. If a class is missing from the labels, every text is scored
        with the smoothed proportion of label 1, or 0.5 if there are no labels.
        A document labelled both 0 and 1 is used as an example of both classes.
        """
        sample = LabelledSample.draw(
            docs, labels, label_column, max_rows, max_bytes, id_column, text_column
        )
        return cls.from_sample(sample, dictionary_bytes)

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, dictionary_bytes: int
    ) -> CompressionClassifier:
        texts = np.array([text.encode() for text in sample.texts], dtype=object)
        folds = np.arange(len(texts)) % _FOLDS
        gains = np.zeros(len(texts))

        def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
            train_texts = _remove_shared_sentences(texts[train_mask])
            labels = sample.labels[train_mask]
            return tuple(
                _train_dictionary(train_texts[labels == label], dictionary_bytes)
                for label in (0, 1)
            )

        for fold in range(_FOLDS):
            gains[folds == fold] = _compression_gains(
                texts[folds == fold], train_dictionaries(folds != fold)
            )
        return cls(
            train_dictionaries(folds >= 0),
            Calibration.fit(_calibration_features(gains, texts), sample),
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``compression_gain``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) without a shuffle.

        The gain is the bytes saved by the high-quality dictionary over the low-quality one, relative to the text
        size. Null or empty texts get a gain of 0 and the calibrated score for the shortest texts. Identical texts get
        identical scores. Texts are never truncated, and empty input produces empty output. The new columns overwrite
        input columns with the same names; all other columns are preserved.
        """
        scored_df = with_struct_fields(
            docs,
            map_texts(
                text_column, self._score, "compression_gain double, score double"
            ),
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _score(self, texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        gains = _compression_gains(encoded_texts, self.dictionaries)
        scores = self.calibration(_calibration_features(gains, encoded_texts))
        return pa.StructArray.from_arrays(
            [gains, scores], ["compression_gain", "score"]
        )


def _remove_shared_sentences(texts: Sequence[bytes]) -> np.ndarray:
    """Remove sentences that appear in more than one text.

    Boilerplate carries no quality signal, but would dominate any dictionary trained on it.
    """
    sentences_by_text = [re.findall(rb"[^.\n]*.?", text, re.DOTALL) for text in texts]
    doc_freq = Counter(
        sentence for sentences in sentences_by_text for sentence in set(sentences)
    )
    return np.array(
        [
            b"".join(s for s in sentences if doc_freq[s] == 1)
            for sentences in sentences_by_text
        ],
        dtype=object,
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size]


def _compression_gains(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    bytes_saved = [
        sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in _split_into_chunks(text)
        )
        for text in texts
    ]
    return np.array(bytes_saved) / _smoothed_sizes(texts)


def _calibration_features(gains: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Return two features: the percentage gain, shrunk toward 0 for short texts, and the shrinkage weight.

    The gain is arcsinh-transformed to dampen its long tails.
    """
    shrinkage = _SMOOTHING_BYTES / _smoothed_sizes(texts)
    return np.column_stack([(1 - shrinkage) * np.arcsinh(100 * gains), shrinkage])


def _smoothed_sizes(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), float) + _SMOOTHING_BYTES
