"""Join-based, size-partitioned MinHash containment search for benchmarks that are too large to broadcast.

1. Build a MinHash sketch of each item. Shingles shared by many items, such as question template boilerplate, are
   excluded from the sketches as far as the threshold allows.
2. Scan the texts once, recording the shingles that pass a Bloom filter of the item shingles and the window widths
   for which each one is a minimum.
3. Join window minima to item minima to find candidates, then compute exact containment from the recorded shingles.

Texts and items are never collected to the driver, and texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallywick.llm.bloom import build_bloom_filter, may_hold
from tallywick.llm.frames import map_texts, with_struct_fields
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets
from tallywick.llm.words import TokenizedTexts, mix64, shingles, row_value_counts
from tallywick.operators.joins import salted_join
from tallywick.session import stored

# Shingles that occur in more than this many items are treated as template boilerplate.
_TEMPLATE_ITEMS = 16


def hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit shingle hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def required_hash_count(resemblance: float, miss_chance: float) -> int:
    """Return the number of hash functions needed for a false negative rate of at most ``miss_chance``.

    Each hash function detects a leak with probability ``resemblance`` (the Jaccard similarity).
    """
    return math.ceil(math.log(miss_chance) / math.log1p(-resemblance))


@dataclass(frozen=True)
class ContainmentJoin:
    """Join-based containment search. See ``BenchmarkSearch`` for the parameters and results."""

    threshold: float
    shingle_words: int
    miss_chance: float
    min_item_words: int

    def leaks(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``key`` and ``leaks`` for each contaminated row of ``texts`` (key, text), scanning it once."""
        items = self._shingled(items)
        bloom_hits, candidates = self._candidates(texts, items)
        pair_shingles = salted_join(
            candidates,
            items.select("item", "item_id", "shingles").hint("merge"),
            ["item"],
        )
        pair_shingles = pair_shingles.selectExpr(
            "key",
            "item",
            "item_id",
            "size(shingles) AS size",
            "explode(shingles) AS shingle",
        )
        matches = pair_shingles.join(
            bloom_hits.hint("merge"), ["key", "shingle"], "semi"
        )
        pairs = matches.groupBy("key", "item", "item_id").agg(
            (F.count("*") / F.max("size")).alias("containment")
        )
        pairs = pairs.where(col("containment") >= self.threshold)
        return pairs.groupBy("key").agg(
            collect_list(struct("item_id", "containment")).alias("leaks")
        )

    def _shingled(self, items: DataFrame) -> DataFrame:
        """Return each ``item`` with its distinct ``shingles`` of ``span`` words and the count ``needed`` for a leak."""
        shingle_struct = map_texts(
            "text", self._item_shingles, "span int, shingles array<long>"
        )
        items = (
            with_struct_fields(items, shingle_struct)
            .where(col("span") > 0)
            .drop("text")
        )
        min_overlap = greatest(
            ceil(F.size("shingles") * self.threshold - 1e-6), lit(1)
        ).cast("int")
        return stored(
            items.withColumns(
                {"item": monotonically_increasing_id(), "needed": min_overlap}
            ),
            "item-shingles",
        )

    def _candidates(
        self, texts: DataFrame, items: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the Bloom filter hits per ``key`` and the (``key``, ``item``) pairs that share a MinHash value."""
        cells = items.select("item", explode("shingles").alias("shingle"))
        sketches = stored(self._partitioned(items, cells), "item-partitions")
        # Small enough to collect: one row per power of two and per short item length.
        partitions = (
            sketches.groupBy("span", "width").agg(F.min("resemblance")).collect()
        )
        hash_counts = {
            width: required_hash_count(similarity, self.miss_chance)
            for _, width, similarity in partitions
            if width > 1
        }
        spans = sorted({self.shingle_words, *(span for span, _, _ in partitions)})
        bloom_filter = texts.sparkSession.sparkContext.broadcast(
            build_bloom_filter(cells, col("shingle"))
        )

        def find_hits(batch: pa.Array) -> pa.Array:
            return self._sightings(batch, bloom_filter.value, spans, hash_counts)

        def find_minima(sketch_shingles: pa.Array, widths: pa.Array) -> pa.Array:
            return _item_minhash_shingles(
                sketch_shingles, widths.to_numpy(), hash_counts
            )

        hit_arrays = texts.select(
            "key",
            map_texts(
                "text", find_hits, "array<struct<shingle: long, widths: long>>"
            ).alias("seen"),
        )
        bloom_hits = stored(
            hit_arrays.selectExpr("key", "size(seen) AS held", "inline(seen)"),
            "sightings",
        )
        minima = sketches.withColumn(
            "minima", arrow_udf(find_minima, "array<long>")("sketched", "width")
        )
        minima = minima.selectExpr(
            "item", "needed", "width", "meetings", "explode(minima) AS shingle"
        )
        matches = salted_join(bloom_hits, minima.hint("merge"), ["shingle"]).where(
            "widths & width != 0 AND held >= needed"
        )
        pairs = (
            matches.groupBy("key", "item", "meetings")
            .count()
            .where("count >= meetings")
        )
        return bloom_hits, stored(pairs.select("key", "item"), "candidates")

    def _partitioned(self, items: DataFrame, cells: DataFrame) -> DataFrame:
        """Compute each item's ``sketched`` shingles, window ``width`` and minimum window ``resemblance`` for a leak.

        If a leak may contain only a small fraction of the sketched shingles, the required hash functions would select
        them all. Such items get width 1, as do single-shingle items, and every sketched shingle counts as a minimum.
        ``meetings`` is the number of minima that a candidate must share with the item.
        """
        frequent_shingles = (
            cells.groupBy("shingle").count().where(col("count") > _TEMPLATE_ITEMS)
        )
        by_frequency_desc = sort_array(
            collect_list(struct("count", "shingle")), asc=False
        )["shingle"]
        templates = salted_join(cells, frequent_shingles.hint("merge"), ["shingle"])
        templates = templates.groupBy("item").agg(by_frequency_desc.alias("template"))
        sketch_shingles = expr(
            "coalesce(array_except(shingles, slice(template, 1, needed - 1)), shingles)"
        )
        items = items.join(templates.hint("merge"), "item", "left").withColumn(
            "sketched", sketch_shingles
        )
        size = F.size("sketched")
        min_overlap = col("needed") - F.size("shingles") + size
        width = (
            when(min_overlap < size * self.threshold / 2, 1)
            .otherwise(F.pow(2, ceil(log2(size))))
            .cast("long")
        )
        resemblance = (min_overlap / (size + width - 1)).alias("resemblance")
        min_matches = when(width == 1, min_overlap).otherwise(1).alias("meetings")
        return items.select(
            "item",
            "span",
            "needed",
            "sketched",
            width.alias("width"),
            resemblance,
            min_matches,
        )

    def _item_shingles(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.normalised(texts).hashes
        spans = np.where(
            words.lengths() < self.min_item_words,
            0,
            np.minimum(words.lengths(), self.shingle_words),
        )
        shingle_sets = row_value_counts(shingles(words, self.shingle_words))[0]
        for span in np.unique(
            spans[(spans > 0) & (spans < self.shingle_words)]
        ).tolist():
            short_items = np.flatnonzero(spans == span)
            ngrams = shingles(words, span)
            shingle_sets.values[shingle_sets.offsets[short_items]] = ngrams.values[
                ngrams.offsets[short_items]
            ]
        columns = [
            pa.array(spans, pa.int32()),
            RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists(),
        ]
        return pa.StructArray.from_arrays(columns, ["span", "shingles"])

    def _sightings(
        self,
        texts: pa.Array,
        bloom_filter: np.ndarray,
        spans: Sequence[int],
        hash_counts: Mapping[int, int],
    ) -> pa.Array:
        """Return each text's distinct Bloom filter hits, with a bitmask of the widths for which each is a minimum."""
        words = TokenizedTexts.normalised(texts).hashes
        span_hits = []
        for span in spans:
            text_shingles = shingles(words, span)
            positions = np.flatnonzero(may_hold(bloom_filter, text_shingles.values))
            widths = np.ones(len(positions), dtype=np.int64)
            for width, count in (
                hash_counts.items() if span == self.shingle_words else ()
            ):
                widths += width * _is_window_minimum(
                    text_shingles.values, positions, width, count
                )
            rows = text_shingles.offsets.searchsorted(positions, "right") - 1
            span_hits.append(
                [rows, text_shingles.values[positions].view(np.int64), widths]
            )
        table = np.hstack(span_hits)
        rows, values, widths = table[:, np.lexsort((table[1], table[0]))]
        starts = np.flatnonzero(
            (np.diff(rows, prepend=-1) != 0) | (values != np.roll(values, 1))
        )
        columns = [values[starts], np.bitwise_or.reduceat(widths, starts)]
        hits = pa.StructArray.from_arrays(columns, ["shingle", "widths"])
        return pa.ListArray.from_arrays(
            rows[starts].searchsorted(np.arange(len(texts) + 1)).astype(np.int32), hits
        )


def _is_window_minimum(
    values: np.ndarray, positions: np.ndarray, width: int, count: int
) -> np.ndarray:
    """Return whether the value at each position is its window's minimum under any of ``count`` hash functions."""
    windows, window_indices = np.unique(positions // width, return_inverse=True)
    by_window = values.take(
        np.arange(width)[:, None] + windows * width, mode="clip"
    ).astype(np.uint32)
    is_minimum = np.zeros(by_window.shape, dtype=bool)
    for multiplier in hash_multipliers(count):
        hashed = by_window * multiplier
        is_minimum |= hashed == hashed.min(axis=0)
    return is_minimum[positions % width, window_indices]


def _item_minhash_shingles(
    sketch_shingles: pa.Array, widths: np.ndarray, hash_counts: Mapping[int, int]
) -> pa.Array:
    """Return each item's shingles that are its minimum under any of its size partition's hash functions."""
    items = RaggedArray(
        sketch_shingles.flatten().to_numpy(),
        lengths_to_offsets(sketch_shingles.value_lengths().to_numpy()),
    )
    rows = items.owners()
    values = items.values.astype(np.uint32)
    counts = np.array(
        [hash_counts.get(width, 0) for width in widths.tolist()], dtype=np.int64
    )[rows]
    is_minimum = counts == 0
    for hash_index, multiplier in enumerate(hash_multipliers(counts.max(initial=0))):
        hashed = values * multiplier
        is_minimum |= (
            hashed == np.minimum.reduceat(hashed, items.offsets[:-1])[rows]
        ) & (hash_index < counts)
    positions = np.flatnonzero(is_minimum)
    return RaggedArray(
        items.values[positions], positions.searchsorted(items.offsets)
    ).to_lists()
