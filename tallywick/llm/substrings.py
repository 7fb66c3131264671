"""Exact substring deduplication using prefix-partitioned suffix trees.

The input is scanned three times: to choose the partition prefixes, to shuffle each suffix to the task that builds its
subtree, and to remove the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallywick.llm.frames import (
    left_join_as_struct,
    iter_batches,
    row_key,
    iter_text_slices,
    unique_column_name,
    sanitize_text,
)
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallywick.llm.suffix_groups import PrefixPartitioner, WordWindows
from tallywick.llm.suffix_tree import find_repeated_spans
from tallywick.llm.words import TokenizedTexts
from tallywick.session import session_settings, get_shuffle_partitions, stored

# Suffixes are buffered up to this size, then compressed per group for the shuffle.
_GATHERED_BYTES = 32 << 20
_MAX_TASKS = 1 << 14
# The suffix shuffle files are larger than the corpus, so have Spark delete them before the texts are shuffled.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_REMOVAL_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every sequence of ``min_words`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by id (nulls last)
    and then by position, and the first one is kept. Duplicates are detected on the original input. Rows with the same
    id and text count as one document and get the same result; rows that share only an id are ordered by text hash.
    Each subtree covers about ``group_words`` words of the corpus.
    """

    min_words: int = 20
    group_words: int = 1 << 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if min(self.min_words, self.group_words) < 1:
            raise ValueError("min_words and group_words must be positive")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans and their trailing whitespace from each text. No rows are dropped.

        Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal runs of repeated words
        with ``start`` and exclusive ``end``. These overwrite input columns with the same names; others are preserved.
        Null texts become empty strings, texts of any length are searched fully, and empty input produces empty output.
        """
        join_key = row_key(self.id_column, self.text_column)
        temp_column = unique_column_name(docs, "found")
        texts = docs.select(
            join_key.alias("key"), sanitize_text(self.text_column).alias("text")
        )
        spans_df = (
            self._stretches(texts)
            .groupBy("key")
            .agg(collect_list(struct("start", "end")).alias("spans"))
        )
        joined_df = left_join_as_struct(docs, join_key, spans_df, temp_column)
        doc_spans = coalesce(col(temp_column)["spans"], array().cast(_SPANS_SCHEMA))
        deduped_df = joined_df.withColumn(
            temp_column,
            arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA).asNondeterministic()(
                sanitize_text(self.text_column), doc_spans
            ),
        )
        result_columns = {
            name: col(temp_column)[name]
            for name in ("n_words", "n_removed", "removed_spans")
        }
        return deduped_df.withColumns(
            {self.text_column: col(temp_column)["text"], **result_columns}
        ).drop(temp_column)

    def _stretches(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping word spans, by ``key``, that together cover all repeated words."""
        spark = texts.sparkSession
        window_size = self.min_words
        partitioner = PrefixPartitioner.fit(texts, window_size, self.group_words)
        partitioner_bc = spark.sparkContext.broadcast(partitioner)
        template_df = texts.selectExpr(
            "key.*",
            "0 AS start",
            "0 AS lead",
            "false AS is_spread",
            "binary('') AS words",
        )
        suffix_schema = to_arrow_schema(template_df.schema.toNullable())

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in map(_deduplicate_batch, batches)
                for rows in iter_text_slices(batch["text"])
            )
            suffixes = (
                _extract_suffixes(
                    chunk, window_size, partitioner_bc.value, suffix_schema
                )
                for chunk in chunks
            )
            for buffer in iter_batches(
                suffixes, lambda batch: batch.nbytes, _GATHERED_BYTES
            ):
                combined = pa.concat_batches(buffer)
                buffer.clear()
                yield _serialize_suffix_groups(combined)

        def find_repeats(payloads: pa.Table) -> pa.Table:
            decompressed = (
                zstandard.decompress(payload.as_buffer())
                for payload in payloads["parcel"]
            )
            suffixes = (
                pa.ipc.read_record_batch(content, suffix_schema)
                for content in decompressed
            )
            return _find_group_repeats(
                _sort_and_deduplicate(pa.Table.from_batches(suffixes)), window_size
            )

        salted_df = texts.selectExpr("key.*", "xxhash64(key) AS salt", "text")
        num_partitions = min(
            partitioner.groups, max(_MAX_TASKS, get_shuffle_partitions(spark))
        )
        payloads_df = salted_df.mapInArrow(
            partition_suffixes, "group int, parcel binary"
        ).repartitionById(num_partitions, "group")
        result_schema = template_df.selectExpr(
            "id", "content", "0L AS start", "0L AS end", "words AS claim"
        ).schema.toNullable()
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            spans_df = stored(
                payloads_df.groupBy("group").applyInArrow(find_repeats, result_schema),
                "repeats",
            )

        # A window salted across several groups has a first occurrence in each. Keep only the earliest one overall.
        window_spec = Window.partitionBy("claim").orderBy(
            asc_nulls_last("id"), "content", "start"
        )
        ranked_df = spans_df.where("claim IS NOT NULL").withColumn(
            "place", row_number().over(window_spec)
        )
        repeats_df = spans_df.where("claim IS NULL").union(
            ranked_df.where("place > 1").drop("place")
        )
        return repeats_df.select(struct("id", "content").alias("key"), "start", "end")


def _first_occurrence_indices(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Return the index of the first row for each distinct key, in ascending order."""
    indexed = table.select(keys).append_column(
        "row", pa.array(np.arange(table.num_rows))
    )
    return np.sort(
        indexed.group_by(keys, use_threads=False)
        .aggregate([("row", "min")])["row_min"]
        .to_numpy()
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    first_indices = _first_occurrence_indices(pa.table(batch), ["id", "content"])
    return batch if len(first_indices) == batch.num_rows else batch.take(first_indices)


def _extract_suffixes(
    batch: pa.RecordBatch,
    window_size: int,
    partitioner: PrefixPartitioner,
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Return one row per suffix with its ``group`` and the ``words`` covered by its windows.

    ``lead`` is the number of those words that precede the suffix's ``start``.
    """
    windows = WordWindows.of(batch["text"], window_size)
    if not len(windows.first):
        return pa.RecordBatch.from_pylist(
            [], schema.append(pa.field("group", pa.int32()))
        )
    group_ids, is_salted = partitioner.place(windows, batch["salt"].to_numpy())
    is_boundary = (
        (np.diff(windows.anchor) != 0)
        | (np.diff(group_ids) != 0)
        | is_salted[1:]
        | is_salted[:-1]
    )
    bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    text_indices, window_starts, anchors = (
        values[bounds[:-1]] for values in (windows.text, windows.first, windows.anchor)
    )
    columns = [
        batch["id"].take(text_indices),
        batch["content"].take(text_indices),
        anchors - windows.words.hashes.offsets[text_indices],
        anchors - window_starts,
        is_salted[bounds[:-1]],
        windows.passages(window_starts, np.diff(bounds) + window_size - 1),
    ]
    return pa.record_batch(columns, schema=schema).append_column(
        "group", pa.array(group_ids[bounds[:-1]])
    )


def _serialize_suffix_groups(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    order = np.argsort(suffixes["group"].to_numpy(), kind="stable")
    compressor = zstandard.ZstdCompressor(level=3)
    group_ids, starts = np.unique(
        suffixes["group"].to_numpy()[order], return_index=True
    )
    records = suffixes.drop_columns("group")
    payloads = [
        compressor.compress(records.take(rows).serialize())
        for rows in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {"group": group_ids, "parcel": pa.array(payloads, pa.binary())}
    )


def _sort_and_deduplicate(suffixes: pa.Table) -> pa.Table:
    """Sort suffixes in corpus order and drop the duplicates produced by identical input rows."""
    keys = suffixes.select(["id", "content", "start", "lead"])
    first_indices = _first_occurrence_indices(keys, keys.column_names)
    order = pc.sort_indices(
        keys.take(first_indices), [(name, "ascending") for name in keys.column_names]
    )
    return suffixes.take(first_indices[order.to_numpy()])


def _find_group_repeats(suffixes: pa.Table, window_size: int) -> pa.Table:
    """Return one group's repeated spans, plus its first occurrence of each salted window.

    First occurrences carry the window text in ``claim`` so they can be deduplicated across groups.
    """
    text = RaggedArray.from_bytes(suffixes["words"].combine_chunks())
    word_bounds = np.concatenate([[0], np.flatnonzero(text.values == ord(" ")) + 1])
    bounds = np.searchsorted(word_bounds, text.offsets)
    context_lengths = suffixes["lead"].to_numpy()
    words = RaggedArray(text.values, word_bounds).to_binary()
    span_starts, span_ends = find_repeated_spans(
        words,
        bounds[:-1] + context_lengths,
        np.diff(bounds) - context_lengths,
        context_lengths,
        window_size,
    )

    is_local_first = suffixes["is_spread"].to_numpy() & (span_starts == span_ends)
    span_starts[is_local_first], span_ends[is_local_first] = (
        -context_lengths[is_local_first],
        window_size - context_lengths[is_local_first],
    )
    rows = np.flatnonzero(span_starts < span_ends)
    suffix_starts = suffixes["start"].to_numpy()
    return pa.table(
        {
            "id": suffixes["id"].take(rows),
            "content": suffixes["content"].take(rows),
            "start": (suffix_starts + span_starts)[rows],
            "end": (suffix_starts + span_ends)[rows],
            "claim": suffixes["words"].take(pa.array(rows, mask=~is_local_first[rows])),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[rows], spans[rows])
            for rows in iter_text_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts.between_spaces(texts)
    text = words.text
    word_offsets = words.hashes.offsets
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths())
    starts, ends = (
        field.to_numpy() + word_offsets[text_indices]
        for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    text_indices, starts, max_ends = (
        text_indices[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )

    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(text.values))[ends],
            text.offsets[text_indices + 1],
        )
        - byte_starts
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    deduped_text = RaggedArray(
        np.delete(text.values, concat_ranges(byte_starts, byte_lengths)),
        text.offsets - lengths_to_offsets(byte_lengths)[span_offsets],
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts - word_offsets[text_indices], ends - word_offsets[text_indices]],
        ["start", "end"],
    )
    result_columns = {
        "text": deduped_text.to_binary().cast(pa.string()),
        "n_words": np.diff(word_offsets),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), merged_spans
        ),
    }
    return pa.StructArray.from_arrays(
        list(result_columns.values()), list(result_columns)
    )
