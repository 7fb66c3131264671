"""Token ids and offsets from a byte-level BPE tokenizer, cached per distinct word."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallywick.llm.frames import iter_batches
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 4 << 20

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 160
_BYTES_PER_CALL = 1 << 14
# Bytes that can begin a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The returned JSON is serialized with the tasks, so executors do not need the file.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError("the tokenizer must be byte-level and must not alter the text")
    if not all(token["special"] for token in config.get("added_tokens", ())):
        raise ValueError("the tokenizer's added tokens must all be special")
    return tokenizer_json


class Encoder:
    """Caching encoder that produces the same ids as running the tokenizer on whole texts.

    Special token strings are encoded as those tokens, or as ordinary text if ``literal_specials`` is set.
    Texts are split into words at boundaries where the byte-level pre-tokenizer would split anyway, and only
    cache misses are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = literal_specials
        special_tokens = (
            []
            if literal_specials
            else self.tokenizer.get_added_tokens_decoder().values()
        )
        self._specials = "|".join(re.escape(token.content) for token in special_tokens)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        text = RaggedArray.from_bytes(texts)
        boundaries = _find_word_boundaries(text)
        # A special token changes how the surrounding whitespace is split, so texts containing one are encoded whole.
        if len(
            unsplit_rows := np.flatnonzero(
                pc.match_substring_regex(texts, self._specials)
                if self._specials
                else []
            )
        ):
            boundaries = np.union1d(
                boundaries[
                    ~np.isin(
                        text.offsets.searchsorted(boundaries, "right") - 1, unsplit_rows
                    )
                ],
                text.offsets,
            )
        words = RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = self._ids_of(
            distinct_words, {text[row].tobytes() for row in unsplit_rows}
        )
        ids = RaggedArray.from_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offset of each token in its text, followed by the end offset of the last token."""
        return lengths_to_offsets(self._token_bytes[ids])

    def _ids_of(self, words: list[bytes], unsplit_texts: set[bytes]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        batchable_words = []
        for word in map(words.__getitem__, cache_misses):
            if (
                len(word) > 1
                and word.startswith((b" ", b"\n"))
                and not _MAY_BEGIN_SPACE[word[1]]
                and word not in unsplit_texts
            ):
                batchable_words.append(word)
            else:
                self._learn([word])
        for batch in iter_batches(batchable_words, len, _BYTES_PER_CALL):
            self._learn(batch)
        for index in cache_misses:
            encoded[index] = self._known[words[index]]
        return encoded

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize ``words`` in one call, split the ids by byte offset and cache them per word.

        The words must not affect each other's tokenization when concatenated.
        """
        (encoding,) = self.tokenizer.encode_batch_fast(
            [b"".join(words).decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, dtype=ID_TYPE)
        word_bounds = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        id_offsets = (
            np.searchsorted(self.byte_offsets(ids), word_bounds) * ID_TYPE.itemsize
        ).tolist()
        id_bytes = ids.tobytes()
        self._known.update(
            (word, id_bytes[start:stop])
            for word, start, stop in zip(words, id_offsets, id_offsets[1:])
        )
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(words) + int(word_bounds[-1]) + len(id_bytes)
        )


def _find_word_boundaries(text: RaggedArray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits fall before a space or newline followed by non-whitespace, and between a letter and a period or comma.
    """
    data = text.values
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[text.offsets] = True
    space_positions = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
    )
    is_boundary[space_positions[~_MAY_BEGIN_SPACE[data[space_positions + 1]]]] = True
    punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_positions[_IS_LETTER[data[punctuation_positions - 1]]]] = (
        True
    )
    return np.flatnonzero(is_boundary)
