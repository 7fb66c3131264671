"""Per-document metrics for detecting texts that are too short or too repetitive to train on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallywick.llm.frames import map_texts, with_struct_fields
from tallywick.llm.words import TokenizedTexts, shingles

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW_WORDS = 3


def with_text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add five count columns without a shuffle. Words are split on ASCII whitespace.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a word
    trigram that occurs more than once in the text). All are 0 for null or empty text.
    """
    return with_struct_fields(
        docs,
        map_texts(
            text_column,
            _compute_measures,
            ", ".join(f"{name} long" for name in MEASURES),
        ),
    )


def is_short_or_repetitive(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Return a predicate that flags short or repetitive texts, using the columns from ``with_text_measures``."""
    return (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.between_spaces(texts)
    text = words.text
    word_offsets = words.hashes.offsets
    word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(words.ends - words.starts)])[word_offsets]
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([text.values == symbol for symbol in SYMBOLS])
    )
    counts = (
        words.hashes.lengths(),
        word_bytes - _count_by_text(words.continuation_bytes(), text.offsets),
        _count_by_text(symbol_positions, text.offsets),
        [_count_duplicate_lines(text[row].tobytes()) for row in range(len(text))],
        _count_by_text(_find_repeated_words(words), word_offsets),
    )
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()) for count in counts], MEASURES
    )


def _count_by_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Return the positions of words covered by an n-gram that occurs more than once in the same text."""
    ngrams = shingles(words.hashes, _WINDOW_WORDS)
    text_indices = ngrams.owners()
    keys = ngrams.values + text_indices.view(np.uint64)
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicates = order[np.concatenate([ties, ties + 1])]
    ngram_starts = (
        duplicates + (words.hashes.offsets - ngrams.offsets)[text_indices[duplicates]]
    )
    is_repeated = np.zeros(len(words.starts), dtype=bool)
    for position in range(_WINDOW_WORDS):
        is_repeated[ngram_starts + position] = True
    return np.flatnonzero(is_repeated)
