"""Test word splitting, shingles and token IDs against Python reference implementations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywick.llm.frames import iter_text_slices
from tallywick.llm.tokens import Encoder, read_tokenizer
from tallywick.llm.words import TokenizedTexts, shingles, row_value_counts
from tests.llm.texts import reference_shingles

TEXT_FRAGMENTS = [
    *"aB é,.\n\t\r'9_«—😀語かก。한Ж\x00\x1c\x85\xa0 　",
    "'s",
    "  ",
    "w" * 9,
    "w" * 70,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@pytest.fixture(
    scope="module", params=[False, True], ids=["special tokens", "literal specials"]
)
def encoders(request):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    if request.param:
        tokenizer.encode_special_tokens = True
    return Encoder(read_tokenizer(), request.param), tokenizer


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingles_map_one_to_one_to_hashes(texts, size):
    actual = shingles(
        TokenizedTexts.normalised(pa.array(["skipped", *texts])[1:]).hashes, size
    )
    expected = [reference_shingles(text, size) for text in texts]
    assert actual.lengths().tolist() == list(map(len, expected))
    flattened = [shingle for row in expected for shingle in row]
    assert (
        len(set(zip(actual.values.tolist(), flattened)))
        == len(set(flattened))
        == len(set(actual.values.tolist()))
    )
    distinct, counts = row_value_counts(actual)
    expected_counts = Counter(zip(actual.owners().tolist(), actual.values.tolist()))
    assert (
        dict(
            zip(
                zip(distinct.owners().tolist(), distinct.values.tolist()),
                counts.tolist(),
            )
        )
        == expected_counts
    )


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=400)
def test_encoder_ids_match_tokenizer(encoders, texts):
    (encoder, tokenizer), texts = encoders, [
        *texts,
        "a\n\n<|endoftext|> b",
        " c\n",
        "\n<|endoftext|>",
    ]
    ids = encoder.encode(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        assert ids[row].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.byte_offsets(ids[row])[-1] == len(text.encode())


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["a" * size for size in (300, 5000, 0, 400, 400, 400, 1)])
    slices = list(iter_text_slices(texts, 1000))
    assert np.concatenate(
        [np.arange(7)[text_slice] for text_slice in slices]
    ).tolist() == list(range(7))
    assert all(
        sum(map(len, texts[text_slice].to_pylist()[:-1])) < 1000
        for text_slice in slices
    )
