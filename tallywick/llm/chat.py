"""Format conversations as training text, with token ids and a loss mask over the assistant's responses.

Each turn is rendered as ``<turn>ROLE``, a newline, the text, a newline, ``</turn>`` and a newline.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, isnull, length
from tokenizers import Tokenizer

from tallywick.llm.frames import iter_batches, map_rows, sanitize_text, get_column_type
from tallywick.llm.tokens import Encoder, read_tokenizer
from tallywick.operators.joins import lookup_join
from tallywick.operators.ranking import with_running_totals
from tallywick.session import get_shuffle_partitions, stored

_OPEN, _CLOSE = "<turn>", "\n</turn>\n"
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)
# Escaping inserts one backslash inside each control string and before leading whitespace, which could otherwise
# be merged into one token with the template. All other backslashes are left unchanged.
_CONTROL = r"\\*(?:/?turn>|\|\w+\|>)"
_ESCAPE = re.compile(rf"<(?={_CONTROL})|\A(?=\\*\s)")
_UNESCAPE = re.compile(rf"(?<=<)\\(?={_CONTROL})|\A\\(?=\\*\s)")

_PARTS_PER_SECTION = 1 << 32
_TURN_OVERHEAD = 32
_ENCODE_BATCH_CHARS = 1 << 20
_DECODED_PART_SCHEMA = (
    "n_turns long, said string, loss_chars long, taught string, formatted_chars long"
)


def escape(text: str) -> str:
    """Escape control strings and leading whitespace in ``text``. ``unescape`` is the inverse."""
    return _ESCAPE.sub(r"\g<0>\\", text) if "<" in text or _ESCAPE.match(text) else text


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text) if "\\" in text else text


def render_turns(
    turns: Iterable[tuple[str, str]], loss_roles: Collection[str]
) -> tuple[bytes, np.ndarray]:
    """Return the turns rendered as UTF-8 and the (start, end) byte span of each text included in the loss."""
    rendered, spans = bytearray(), []
    for role, text in turns:
        encoded_role = role.replace("%", "%25").replace("\n", "%0A")
        rendered += f"{_OPEN}{escape(encoded_role)}\n".encode()
        start = len(rendered)
        rendered += escape(text).encode()
        if text and role in loss_roles:
            spans.append((start, len(rendered)))
        rendered += _CLOSE.encode()
    return bytes(rendered), np.array(spans, dtype=np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text rendered by ``render_turns`` back into (role, text) pairs."""
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]


def loss_mask(token_offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap a span. Both inputs are sorted, so each span takes two binary searches."""
    starts = np.searchsorted(token_offsets, spans[:, 0], "right") - 1
    ends = np.searchsorted(token_offsets, spans[:, 1], "left")
    size = len(token_offsets)
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )


def decode_loss_spans(
    tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray
) -> list[str]:
    """Decode and unescape each contiguous run of tokens selected by the loss mask."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return [
        unescape(tokenizer.decode(ids[start:stop].tolist())) for start, stop in bounds
    ]


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    tokenizer_path: str | None = None,
    max_part_chars: int = 1 << 20,
) -> DataFrame:
    """Render and tokenize the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation in one step.

    Returns ``conv_id``, ``part``, ``is_whole``, ``n_turns``, ``text``, ``input_ids`` and ``loss_mask``. Each
    conversation produces one row unless it exceeds ``max_part_chars`` characters, in which case it is split into
    parts at turn boundaries. Part numbers are increasing but not consecutive, and the parts are distributed across
    tasks regardless of the turn numbers.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation. Null
    turns sort last, ties on turn are broken by role and text, and duplicate rows are preserved. Other columns are
    dropped. Empty input produces no rows.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    rows = rows.withColumn(
        "chars", length("role").cast("long") + length("text") + _TURN_OVERHEAD
    )
    length_flags = rows.groupBy("conv_id").agg(
        (F.sum("chars") > max_part_chars).alias("is_long")
    )
    long_conversations = stored(length_flags.where("is_long"), "long-conversations")
    flagged_turns = lookup_join(
        rows, long_conversations, ["conv_id"], "left", null_safe=True
    )
    unsplit_exprs = [
        "conv_id",
        "0L AS section",
        "true AS is_whole",
        "turn",
        "role",
        "text",
        "1L AS copies",
    ]
    sections = flagged_turns.where("is_long IS NULL").selectExpr(*unsplit_exprs)
    if not long_conversations.isEmpty():
        sections = sections.union(
            _assign_sections(flagged_turns.where("is_long"), max_part_chars)
        )
    sorted_turns = (
        sections.repartition(
            get_shuffle_partitions(turns.sparkSession), "conv_id", "section"
        )
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
    )
    schema = (
        f"conv_id {get_column_type(turns, 'conv_id')}, part long, is_whole boolean, n_turns long, text string, "
        "input_ids array<int>, loss_mask array<boolean>"
    )
    format_args = read_tokenizer(tokenizer_path), frozenset(loss_roles), max_part_chars
    return map_rows(sorted_turns, partial(_format_partition, *format_args), schema)


def audit_conversations(
    formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute counts and checksums to validate the content and loss masks produced by ``format_conversations``.

    Returns one row per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each
    turn) from the parsed text; ``loss_chars`` and ``loss_sha256`` from the decoded tokens selected by the loss mask;
    and ``formatted_chars``. Unsplit conversations are hashed within their partition, so only their digests are
    materialized. Parts of a split conversation are decoded within their partitions, then hashed incrementally in order.
    """
    conv_id_ddl = f"conv_id {get_column_type(formatted, 'conv_id')}"
    parts = map_rows(
        formatted.select(
            "conv_id", "part", "is_whole", "text", "input_ids", "loss_mask"
        ),
        partial(_decode_parts, read_tokenizer(tokenizer_path)),
        f"{conv_id_ddl}, part long, is_whole boolean, {_DECODED_PART_SCHEMA}",
    )
    parts = stored(parts, "conversations")
    split_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    split_digests = map_rows(
        split_parts.drop("part", "is_whole"),
        _digest_parts,
        f"{conv_id_ddl}, {_DECODED_PART_SCHEMA}",
    )
    digests = parts.where("is_whole").drop("part", "is_whole").union(split_digests)
    return digests.withColumnsRenamed({"said": "turns_sha256", "taught": "loss_sha256"})


def _assign_sections(turns: DataFrame, section_chars: int) -> DataFrame:
    """Assign turns to sections by starting character offset, counting duplicates within a section in ``copies``."""
    distinct_turns = turns.groupBy("conv_id", "turn", "role", "text", "chars").agg(
        count("*").alias("copies")
    )
    sort_keys = [isnull("turn"), "turn", "role", "text"]
    with_offsets = with_running_totals(
        distinct_turns, sort_keys, {"size": expr("chars * copies")}, by=["conv_id"]
    )
    first_section, last_section = (
        f"(size_before + {copy} * chars) DIV {section_chars}"
        for copy in ("0", "(copies - 1)")
    )

    def copies_before_sql(section: str) -> str:
        return f"least(greatest(({section} * {section_chars} - size_before + chars - 1) DIV chars, 0), copies)"

    copies_expr = f"{copies_before_sql('(section + 1)')} - {copies_before_sql('section')} AS copies"
    exploded = with_offsets.withColumn(
        "section", expr(f"explode(sequence({first_section}, {last_section}))")
    )
    return exploded.selectExpr(
        "conv_id", "section", "false", "turn", "role", "text", copies_expr
    ).where("copies > 0")


def _decode_parts(definition: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each part's transcript and loss text, as digests for unsplit conversations and as plain text otherwise."""
    tokenizer = None
    for conv_id, part, is_whole, text, ids, mask in rows:
        tokenizer = tokenizer or Tokenizer.from_str(definition)
        turns, loss_text = parse(text), "".join(decode_loss_spans(tokenizer, ids, mask))
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_chars = len(loss_text)
        if is_whole:
            transcript = sha256(transcript.encode()).hexdigest()
            loss_text = sha256(loss_text.encode()).hexdigest()
        yield conv_id, part, is_whole, len(
            turns
        ), transcript, loss_chars, loss_text, len(text)


def _digest_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = sha256()
        loss_hash = sha256()
        counts = np.zeros(3, dtype=np.int64)
        for _, n_turns, transcript, loss_chars, loss_text, formatted_chars in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            counts += n_turns, loss_chars, formatted_chars
        n_turns, loss_chars, formatted_chars = counts.tolist()
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _format_partition(
    definition: str,
    loss_roles: frozenset[str],
    max_part_chars: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    def render_parts() -> Iterator[tuple]:
        for (conv_id, section, is_whole), group in groupby(rows, itemgetter(0, 1, 2)):
            section_turns = (
                (role, text) for *_, role, text, copies in group for _ in range(copies)
            )
            for index, turns in enumerate(
                iter_batches(section_turns, _turn_chars, max_part_chars)
            ):
                yield (
                    conv_id,
                    section * _PARTS_PER_SECTION + index,
                    is_whole,
                    len(turns),
                ), *render_turns(turns, loss_roles)

    encoder = None
    for batch in iter_batches(
        render_parts(), lambda part: len(part[1]), _ENCODE_BATCH_CHARS
    ):
        encoder = encoder or Encoder(definition, literal_specials=True)
        ids = encoder.encode(
            pa.array([text for _, text, _ in batch], pa.large_binary())
        )
        for row, (metadata, text, spans) in enumerate(batch):
            yield *metadata, text, ids[row].astype(np.int32), loss_mask(
                encoder.byte_offsets(ids[row]), spans
            )


def _turn_chars(turn: tuple[str, str]) -> int:
    return len(turn[0]) + len(turn[1]) + _TURN_OVERHEAD
