"""Vectorised tokenization and shingling of text batches into 64-bit hashes, without a Python object per word."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallywick.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_LONG_WORD_BYTES = 64
# The Unicode blocks of Thai and Lao, Myanmar, Khmer, kana and the Han ideographs.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch of texts: token hashes grouped by text, and each token's byte range in ``text.values``."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, without normalisation."""
        text = RaggedArray.from_bytes(texts)
        return cls._of_runs(
            text, (text.values != ord(" ")) & ~_between(text.values, "\t", "\r")
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into lowercase runs of Unicode letters, marks and digits, treating punctuation as a separator.

        In scripts written without spaces, each character is a separate token.
        """
        text = RaggedArray.from_bytes(pc.utf8_lower(texts))
        data = text.values
        in_token = _between(data, "a", "z") | _between(data, "0", "9") | (data >= 0x80)
        char_starts = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
        chars = (
            RaggedArray(
                data[concat_ranges(char_starts, widths)], lengths_to_offsets(widths)
            )
            .to_binary()
            .dictionary_encode()
        )
        unique_chars = [char.decode() for char in chars.dictionary.to_pylist()]
        categories = [unicodedata.category(char)[0] for char in unique_chars]
        is_separator = np.array(
            [category not in "LMN" for category in categories], dtype=bool
        )[chars.indices.to_numpy()]
        in_token[concat_ranges(char_starts[is_separator], widths[is_separator])] = False
        is_unspaced = [
            _UNSPACED_SCRIPTS.match(char) is not None for char in unique_chars
        ]
        is_char_token = np.array(is_unspaced, dtype=bool)[chars.indices.to_numpy()]
        return cls._of_runs(
            text,
            in_token,
            char_starts[is_char_token],
            (char_starts + widths)[is_char_token],
        )

    @classmethod
    def _of_runs(
        cls, text: RaggedArray, in_token: np.ndarray, *boundaries: np.ndarray
    ) -> TokenizedTexts:
        same_token = np.zeros(len(in_token) + 1, dtype=bool)
        same_token[1:-1] = in_token[:-1] & in_token[1:]
        same_token[np.concatenate([text.offsets, *boundaries])] = False
        starts = np.flatnonzero(in_token & ~same_token[:-1])
        ends = np.flatnonzero(in_token & ~same_token[1:]) + 1
        hashes = _hash_ranges(text.values, starts, ends - starts)
        return cls(
            text,
            starts,
            ends,
            RaggedArray(hashes, np.searchsorted(starts, text.offsets)),
        )

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each token. The result differs from the token hash of the same bytes."""
        return ~_hash_ranges(
            self.text.values, self.starts, np.minimum(self.ends - self.starts, size)
        )

    def continuation_bytes(self) -> np.ndarray:
        """Return the offsets of UTF-8 continuation bytes."""
        return np.flatnonzero((self.text.values & 0xC0) == 0x80)


def shingles(word_hashes: RaggedArray, size: int = SHINGLE_WORDS) -> RaggedArray:
    """Hash each sliding window of ``size`` words, in text order.

    Texts with fewer than ``size`` words produce one shingle, or none if they have no words.
    """
    if size < 1:
        raise ValueError("a shingle needs at least one word")
    lengths = word_hashes.lengths()
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], size), 0)
    hashes = np.zeros(max(len(padded) - size, 0), dtype=np.uint64)
    for position in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    row_starts = word_hashes.offsets[:-1] + size * np.arange(len(word_hashes))
    return RaggedArray(
        mix64(hashes[concat_ranges(row_starts, counts)]), lengths_to_offsets(counts)
    )


def row_value_counts(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in range(len(rows)):
        sorted_rows[row].sort()
    is_run_start = np.ones(len(sorted_rows.values) + 1, dtype=bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[rows.offsets] = True
    starts = np.flatnonzero(is_run_start)
    return RaggedArray(
        sorted_rows.values[starts[:-1]], np.searchsorted(starts, rows.offsets)
    ), np.diff(starts)


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in vectorised 8-byte steps. The few very long ranges are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
