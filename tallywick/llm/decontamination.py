"""Detect benchmark contamination using size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity (resemblance), which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, and each partition scans the document with its own window width.
Within a partition, containment gives a lower bound on window similarity, which sets the number of hash functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
)

from tallywick.functions.columns import as_column
from tallywick.llm.bloom import bloom_join_as_struct
from tallywick.llm.containment_join import (
    ContainmentJoin,
    required_hash_count,
    hash_multipliers,
)
from tallywick.llm.frames import (
    map_texts,
    row_key,
    unique_column_name,
    sanitize_text,
    get_column_type,
)
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallywick.llm.words import (
    SHINGLE_WORDS,
    TokenizedTexts,
    shingles,
    row_value_counts,
)
from tallywick.session import stored

_MIN_WINDOW_WIDTH = 16


@dataclass(frozen=True)
class BenchmarkSearch:
    """Find leaks: documents that contain at least ``threshold`` of a benchmark item's distinct word shingles.

    Matching ignores case and punctuation. The false negative rate is at most ``miss_chance``, whether the leaked
    text is contiguous or scattered. Every candidate is verified exactly against the full text.

    The strategy depends on the benchmark's size. Up to ``index_bytes`` of text, an in-memory index is sent to every
    task, and the documents are scanned once without a shuffle. Larger benchmarks use a ``ContainmentJoin``: regardless
    of benchmark size, the documents are tokenized once and scanned twice more to attach the results.

    Null or empty items and documents never match. An item with fewer than ``shingle_words`` words is treated as a
    single shingle, and matches any document that contains its words consecutively. Duplicate items are reported once.
    Items with fewer than ``min_item_words`` words are ignored. Texts are never truncated, and an empty DataFrame of
    documents produces an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_chance: float = 1e-6
    index_bytes: int = 8 << 20
    id_column: str = "doc_id"
    text_column: str = "text"
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def mark(
        self, docs: DataFrame, items: DataFrame, output_column: str = "leaks"
    ) -> DataFrame:
        """Add ``output_column``, a sorted array with the ``item_id`` and ``containment`` of each leak.

        ``items`` must have ``item_id`` and ``text`` columns. An existing ``output_column`` is overwritten, and all
        other columns pass through.
        """
        return_type = f"array<struct<item_id: {get_column_type(items, 'item_id')}, containment: double>>"
        items = stored(
            items.select("item_id", sanitize_text("text").alias("text")).distinct(),
            "items",
        )
        total_bytes = (
            items.agg(F.sum(greatest(octet_length("text"), lit(256)))).first()[0] or 0
        )
        if total_bytes <= self.index_bytes:
            table = items.toArrow()
            index = _BenchmarkIndex(
                table["item_id"].combine_chunks(), table["text"].combine_chunks(), self
            )
            return docs.withColumn(
                output_column,
                sort_array(map_texts(self.text_column, index.search, return_type)),
            )

        join_key = row_key(self.id_column, self.text_column)
        match_column = unique_column_name(
            docs.withColumn(output_column, lit(0)), "found"
        )
        join = ContainmentJoin(
            self.threshold, self.shingle_words, self.miss_chance, self.min_item_words
        )
        texts = docs.select(
            join_key.alias("key"), as_column(self.text_column).alias("text")
        )
        joined = bloom_join_as_struct(
            docs, join_key, stored(join.leaks(texts, items), "leaks"), match_column
        )
        return joined.withColumn(
            output_column, sort_array(coalesce(col(match_column)["leaks"], array()))
        ).drop(match_column)

    def drop(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, unchanged.

        Short items such as "Yes." match many clean documents by chance. Raise ``min_item_words`` to avoid dropping them.
        """
        leaks_column = unique_column_name(docs, "leaks")
        return (
            self.mark(docs, items, leaks_column)
            .where(size(as_column(leaks_column)) == 0)
            .drop(leaks_column)
        )


@dataclass(frozen=True)
class _SizePartition:
    """MinHash index of items with up to ``width`` shingles. Row k of ``minima`` has their sorted minima for hash k."""

    width: int
    minima: np.ndarray
    items: np.ndarray
    may_hold: np.ndarray


class _BenchmarkIndex:
    """In-memory index of items, partitioned by size. Items shorter than a shingle use an exact lookup per length."""

    def __init__(self, ids: pa.Array, texts: pa.Array, settings: BenchmarkSearch):
        self.ids, self.settings = ids, settings
        words = TokenizedTexts.normalised(texts).hashes
        lengths = np.where(
            words.lengths() < settings.min_item_words, 0, words.lengths()
        )
        self.short = {}
        for length in np.unique(
            lengths[(lengths > 0) & (lengths < settings.shingle_words)]
        ).tolist():
            items = np.flatnonzero(lengths == length)
            ngrams = shingles(words, length)
            hashes = ngrams.values[ngrams.offsets[items]]
            self.short[length] = np.sort(hashes), items[np.argsort(hashes)]
        self.shingles = row_value_counts(shingles(words, settings.shingle_words))[0]
        sizes = np.where(lengths < settings.shingle_words, 0, self.shingles.lengths())
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, _MIN_WINDOW_WIDTH))).astype(
            np.int64
        )
        self.partitions = [
            self._partition(int(width), np.flatnonzero((widths == width) & (sizes > 0)))
            for width in np.unique(widths[sizes > 0])
        ]

    def _partition(self, width: int, items: np.ndarray) -> _SizePartition:
        sizes = self.shingles.lengths()[items]
        # A hash function detects a leak if the minimum over the union of item and window shingles is a shared shingle.
        resemblance = self.settings.threshold * sizes.min() / (sizes.min() + width - 1)
        hash_count = required_hash_count(resemblance, self.settings.miss_chance)
        values = self.shingles.values[
            concat_ranges(self.shingles.offsets[items], sizes)
        ].astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        minima = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in hash_multipliers(hash_count)
            ]
        )
        order = np.argsort(minima, axis=1)
        prefilter = np.zeros(1 << min((128 * minima.size).bit_length(), 24), dtype=bool)
        prefilter[minima & (len(prefilter) - 1)] = True
        return _SizePartition(
            width,
            np.take_along_axis(minima, order, 1),
            items[order].astype(np.int32),
            prefilter,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items and their containment scores for each text."""
        words = TokenizedTexts.normalised(texts).hashes
        text_shingles = shingles(words, self.settings.shingle_words)
        exact_pairs = np.concatenate([np.empty(0, np.int64), *self._quoted(words)])
        pairs = np.unique(
            np.concatenate([exact_pairs, *self._candidates(text_shingles)])
        )
        rows, items = np.divmod(pairs, max(len(self.ids), 1))
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        containment = np.zeros(len(pairs))
        for row in np.unique(rows):
            row_slice = slice(bounds[row], bounds[row + 1])
            containment[row_slice] = self._containment(
                items[row_slice], np.sort(text_shingles[row])
            )
        containment[pairs.searchsorted(exact_pairs)] = 1
        is_leak = containment >= self.settings.threshold
        columns = [self.ids.take(items[is_leak]), containment[is_leak]]
        leaks = pa.StructArray.from_arrays(columns, ["item_id", "containment"])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[is_leak], np.arange(len(texts) + 1)).astype(np.int32),
            leaks,
        )

    def _quoted(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield integer-encoded (text, short item) pairs where the text contains the item's words consecutively."""
        for length, (hashes, items) in self.short.items():
            shingle_sets = row_value_counts(shingles(words, length))[0]
            starts = hashes.searchsorted(shingle_sets.values)
            counts = hashes.searchsorted(shingle_sets.values, "right") - starts
            yield shingle_sets.owners().repeat(counts) * len(self.ids) + items[
                concat_ranges(starts, counts)
            ]

    def _candidates(self, text_shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield integer-encoded (text, item) pairs where a window and the item share a MinHash value.

        Windows run over the concatenated texts, so each match is attributed to the texts that contain the minimum.
        """
        if not self.partitions or not len(text_shingles.values):
            return
        values = text_shingles.values.astype(np.uint32)
        values = np.pad(values, (0, -len(values) % self.partitions[-1].width), "edge")
        by_window = np.ascontiguousarray(values.reshape(-1, _MIN_WINDOW_WIDTH).T)
        for hash_index, multiplier in enumerate(
            hash_multipliers(max(len(part.minima) for part in self.partitions))
        ):
            width = _MIN_WINDOW_WIDTH
            minima = (by_window * multiplier).min(axis=0)
            for part in (
                part for part in self.partitions if hash_index < len(part.minima)
            ):
                while width < part.width:
                    width = 2 * width
                    minima = np.minimum(minima[0::2], minima[1::2])
                windows = np.flatnonzero(
                    part.may_hold.take(minima & (len(part.may_hold) - 1))
                )
                starts = part.minima[hash_index].searchsorted(minima[windows])
                counts = (
                    part.minima[hash_index].searchsorted(minima[windows], "right")
                    - starts
                )
                if len(hits := np.flatnonzero(counts)):
                    windows = windows[hits]
                    starts = starts[hits]
                    counts = counts[hits]
                    hit, offsets = np.nonzero(
                        values.reshape(-1, width)[windows] * multiplier
                        == minima[windows, None]
                    )
                    positions = np.minimum(
                        windows[hit] * width + offsets, len(text_shingles.values) - 1
                    )
                    rows = text_shingles.offsets.searchsorted(positions, "right") - 1
                    items = part.items[
                        hash_index, concat_ranges(starts[hit], counts[hit])
                    ]
                    yield rows.repeat(counts[hit]) * len(self.ids) + items

    def _containment(self, items: np.ndarray, text_shingles: np.ndarray) -> np.ndarray:
        """Return the fraction of each item's distinct shingles found in ``text_shingles``, which must be sorted."""
        starts = self.shingles.offsets[items]
        sizes = self.shingles.offsets[items + 1] - starts
        item_shingles = self.shingles.values[concat_ranges(starts, sizes)]
        is_match = (
            text_shingles[
                np.minimum(
                    text_shingles.searchsorted(item_shingles), len(text_shingles) - 1
                )
            ]
            == item_shingles
        )
        return (
            np.add.reduceat(is_match, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
            / sizes
        )
