"""Line-level deduplication: remove lines shared by many documents, across the corpus or within a host.

Both operators make two passes over the texts. The first reduces each line to a 96-bit hash and a position, which
are used for all counting. The second removes the lines at the selected positions from each text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tallywick.functions.columns import as_column
from tallywick.llm.frames import (
    left_join_as_struct,
    row_key,
    unique_column_name,
    sanitize_text,
)
from tallywick.operators.joins import lookup_join
from tallywick.session import stored

_LINE_KEY_COLUMNS = ["line_hash", "line_check"]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line whose normalised form appears in at least ``min_documents`` documents.

    Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. Lines shorter than ``min_chars`` code
    points after normalisation are always kept. Adds ``n_lines`` (before removal) and ``n_dropped``.

    Null or empty text counts as one empty line, and a text with all lines removed becomes empty. Every row is
    returned, but rows with the same id (including null) count as one document. Texts are never truncated, and empty
    input produces no rows. Added columns overwrite input columns of the same name; all others pass through.
    """
    join_key = row_key(id_column, text_column)
    lines = _explode_and_hash_lines(
        docs.select(join_key.alias("key"), sanitize_text(text_column).alias("text")),
        _ascii_key,
        min_chars,
    )
    frequent_lines = (
        _count_distinct_documents(lines, _LINE_KEY_COLUMNS)
        .where(col("documents") >= min_documents)
        .select(_LINE_KEY_COLUMNS)
    )
    lines_to_drop = (
        lookup_join(lines, frequent_lines, _LINE_KEY_COLUMNS)
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )
    matches_column = unique_column_name(docs, "found")
    return _remove_lines(
        left_join_as_struct(
            docs, join_key, stored(lines_to_drop, "dropped-lines"), matches_column
        ),
        text_column,
        matches_column,
    ).drop(matches_column)


def strip_host_boilerplate(
    docs: DataFrame,
    max_documents: int = 5,
    max_host_share: float = 0.0,
    max_dropped_share: float = 0.5,
    min_chars_left: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove lines repeated across a host's documents, and flag documents with little content remaining.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, regardless of host size.
    If ``max_host_share`` is set, it must also appear in more than that fraction of the host's documents. Line
    matching ignores case, spacing and digit values. Adds ``n_lines``, ``n_dropped``, ``dropped_chars`` and
    ``depleted``, which is true if more than ``max_dropped_share`` of the characters were removed or fewer than
    ``min_chars_left`` remain.

    Null or empty text counts as one empty line and is flagged as ``depleted``. Blank lines are kept. Null hosts form
    their own group. Every row is returned, but rows with the same id (including null) count as one document. Texts
    are never truncated, and empty input produces no rows. Added columns overwrite input columns of the same name;
    all others pass through.
    """
    join_key = row_key(
        id_column, text_column, host_column, as_column(host_column).isNull()
    )
    texts = docs.select(
        join_key.alias("key"),
        as_column(host_column).alias("host"),
        sanitize_text(text_column).alias("text"),
    )
    lines = _explode_and_hash_lines(texts, _normalised_key, 1)
    group_columns = ["host", *_LINE_KEY_COLUMNS]
    frequent_lines = stored(
        _count_distinct_documents(lines, group_columns).where(
            col("documents") > max_documents
        ),
        "repeated-lines",
    )
    if max_host_share:
        doc_ids = texts.select("host", struct("key.id").alias("key"))
        host_counts = _count_distinct_documents(doc_ids, ["host"]).withColumnRenamed(
            "documents", "host_documents"
        )
        frequent_lines = lookup_join(
            frequent_lines, host_counts, ["host"], null_safe=True
        )
        frequent_lines = frequent_lines.where(
            col("documents") > max_host_share * col("host_documents")
        )
    lines_to_drop = (
        lookup_join(
            lines, frequent_lines.select(group_columns), group_columns, null_safe=True
        )
        .groupBy("key")
        .agg(collect_set(struct("position", "chars")).alias("lines"))
        .selectExpr(
            "key",
            "lines.position AS positions",
            "aggregate(lines.chars, 0L, (n, c) -> n + c + 1) AS chars",
        )
    )

    # The depleted flag only needs the text length, so the text is not shuffled unless the caller selects it.
    length_column = unique_column_name(docs, "size")
    matches_column = unique_column_name(docs, "found")
    joined = left_join_as_struct(
        docs.withColumn(length_column, length(sanitize_text(text_column))),
        join_key,
        stored(lines_to_drop, "dropped-lines"),
        matches_column,
    )
    dropped_chars = least(
        coalesce(col(matches_column)["chars"], lit(0)), col(length_column)
    )
    is_depleted = (dropped_chars > max_dropped_share * col(length_column)) | (
        col(length_column) - dropped_chars < min_chars_left
    )
    cleaned = _remove_lines(joined, text_column, matches_column)
    return cleaned.withColumns(
        {"dropped_chars": dropped_chars, "depleted": is_depleted}
    ).drop(length_column, matches_column)


def _ascii_key(line: Column) -> Column:
    stripped = btrim(line, lit(string.whitespace))
    # For ASCII-only input, lower() is equivalent to translate() and much faster.
    is_ascii = length(line) == octet_length(line)
    translated = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(stripped)).otherwise(translated)


def _normalised_key(line: Column) -> Column:
    single_spaced = regexp_replace(line, r"\s{2,}|[\t-\r]", " ")
    return lower(regexp_replace(trim(single_spaced), "[0-9]+", "0"))


def _explode_and_hash_lines(
    texts: DataFrame, key_func: Callable[[Column], Column], min_chars: int
) -> DataFrame:
    """Materialise one row per line whose key has at least ``min_chars`` characters.

    Each row holds the non-text input columns, ``position``, ``chars`` and the line hash.
    """
    passthrough_columns = texts.drop("text").columns
    lines = texts.select(
        *passthrough_columns, posexplode(split("text", "\n")).alias("position", "line")
    )
    # Wrap the key in explode() so that Spark computes it once instead of re-evaluating it for the filter.
    normalised = explode(array(key_func(col("line")))).alias("normalised")
    keyed = lines.select(
        *passthrough_columns, "position", length("line").alias("chars"), normalised
    )
    hashed = keyed.where(length("normalised") >= min_chars).withColumns(
        dict(zip(_LINE_KEY_COLUMNS, [xxhash64("normalised"), F.hash("normalised")]))
    )
    return stored(hashed.drop("normalised"), "lines")


def _count_distinct_documents(df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Count distinct document ids per group.

    Spark first aggregates by group and id, so a line that appears in every document does not cause skew.
    """
    return df.groupBy(group_columns).agg(
        count_distinct(struct("key.id")).alias("documents")
    )


def _remove_lines(docs: DataFrame, text_column: str, matches_column: str) -> DataFrame:
    """Rebuild each text without the lines at the positions listed in the ``matches_column`` struct."""
    lines_column = unique_column_name(docs, "lines")
    lines = col(lines_column)
    dropped_positions = coalesce(
        col(matches_column)["positions"], array().cast("array<int>")
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    output_columns = {
        text_column: array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
    }
    return (
        docs.withColumn(lines_column, split(sanitize_text(text_column), "\n"))
        .withColumns(output_columns)
        .drop(lines_column)
    )
