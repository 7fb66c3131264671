"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallywick.llm.chat import (
    audit_conversations,
    format_conversations,
    decode_loss_spans,
    loss_mask,
    parse,
    render_turns,
)
from tallywick.llm.tables import SCHEMAS
from tallywick.llm.tokens import Encoder, read_tokenizer
from tests.llm.texts import (
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.tables import frame

TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<|endoftext|>",
    "<",
    "turn>",
    "/",
    "\\",
    "\n",
    " ",
    "\xa0",
    "%0A",
    "%",
    "a",
    ".",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def make_conversations_df(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_turns_round_trip_and_loss_mask_matches_assistant_content(encoder, turns):
    text, spans = render_turns(turns, {"assistant"})
    assert parse(text.decode()) == turns
    assert (
        text.count(b"<turn>") == text.count(b"</turn>") == len(turns)
        and b"<|endoftext|>" not in text
    )
    token_ids = encoder.encode(pa.array([text]))[0]
    loss_texts = decode_loss_spans(
        encoder.tokenizer, token_ids, loss_mask(encoder.byte_offsets(token_ids), spans)
    )
    assert loss_texts == [
        content for role, content in turns if role == "assistant" and content
    ]


def test_loss_mask_includes_every_token_that_overlaps_a_span():
    mask = loss_mask(np.array([0, 2, 5, 6, 9, 12]), np.array([[1, 2], [6, 7], [8, 10]]))
    assert mask.tolist() == [True, False, False, True, True]


def test_null_and_duplicate_turns_are_ordered_deterministically(spark, encoder):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]
    rows += [(1, -1, None, None), (None, 0, "assistant", "")]
    formatted_df = format_conversations(
        with_conflicting_columns(
            make_conversations_df(spark, rows), "part", "sections", "low"
        )
    )
    actual = collect_sorted_tuples(formatted_df, "conv_id", "part", "text", "input_ids")
    assert [(conv_id, part, parse(text)) for conv_id, part, text, _ in actual] == [
        (None, 0, [("assistant", "")]),
        (
            1,
            0,
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ],
        ),
    ]
    assert all(
        token_ids == encoder.tokenizer.encode(text).ids
        for *_, text, token_ids in actual
    )


def test_large_conversations_are_split_at_turn_boundaries_without_data_loss(spark):
    long_conversation = [
        ("assistant" if i % 2 else "user", make_text(i, 10)) for i in range(2000)
    ]
    rows = [(1, 3 * i, *turn) for i, turn in enumerate(long_conversation)]
    rows += [(2, None, "assistant", "same")] * 500 + [
        (3, 0, "assistant", make_text(0, 100_000))
    ]
    formatted_df = format_conversations(
        make_conversations_df(spark, rows), max_part_chars=4000
    )
    assert (
        formatted_df.where("conv_id < 3").selectExpr("max(length(text))").first()[0]
        < 4200
    )

    def build_expected_audit_row(conv_id, turns):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        return (
            conv_id,
            len(turns),
            sha256(transcript).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    assert [
        row[:5] for row in collect_sorted_tuples(audit_conversations(formatted_df))
    ] == [
        build_expected_audit_row(
            conv_id, [row[2:] for row in rows if row[0] == conv_id]
        )
        for conv_id in (1, 2, 3)
    ]


def test_skewed_turn_indices_are_spread_across_partitions_without_changing_tokens(
    spark, encoder
):
    rows = [
        (1, turn, "assistant", make_text(seed, 5))
        for seed, turn in enumerate([*range(400), 10**15])
    ]
    rows += [(2, 7, "user", make_text(seed, 5)) for seed in range(400)] + [
        (3, None, "user", "again")
    ] * 800
    formatted_df = format_conversations(
        make_conversations_df(spark, rows), max_part_chars=1500
    )
    parts_pdf = frame(
        formatted_df.withColumn("task", spark_partition_id()), "conv_id", "part"
    )
    for conv_id, conv_pdf in parts_pdf.groupby("conv_id"):
        expected = [
            row[2:]
            for row in sorted(
                (row for row in rows if row[0] == conv_id), key=lambda row: row[1:]
            )
        ]
        assert (
            parse("".join(conv_pdf.text)) == expected
            and conv_pdf.groupby("task").n_turns.sum().max() < len(expected) / 2
        )
        assert (
            np.concatenate(conv_pdf.input_ids.tolist()).tolist()
            == encoder.tokenizer.encode("".join(conv_pdf.text)).ids
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )
