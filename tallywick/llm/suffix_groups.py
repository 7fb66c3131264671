"""Partition the suffixes of a corpus into task-sized groups by variable-length prefix.

A prefix shared by too many suffixes is replaced by its extensions, and the resulting prefixes are combined into
groups (Mansour, Allam, Skiadopoulos and Kalnis, 2011). Tasks have no random access to the corpus, so each suffix is
shuffled with the words its tree needs. To limit the shuffle size, the tree is sparse: each window of the minimum repeat
length is keyed by the suffix that starts at its minimizer (Roberts et al., 2004). Identical windows have the same
minimizer, so no repeat is missed, and about nine 20-word windows share one suffix.

Hashes are only used for partitioning. The trees compare the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, desc

from tallywick.llm.frames import iter_text_slices
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallywick.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64
from tallywick.session import ship_package, stored

_HEAD_WORDS = 4
# Minimum number of prefixes per group, which keeps group sizes balanced under hash partitioning.
_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_FULL_PREFIX = 64
_MOST_CROWDED_PREFIXES = 1 << 20
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``size`` words over a batch of texts. Positions are word indices across the whole batch.

    For each window, ``text`` is its text index, ``first`` is its start position and ``anchor`` is the start of its
    suffix. At least ``head`` words of that suffix lie inside the window.
    """

    words: TokenizedTexts
    size: int
    head: int
    text: np.ndarray
    first: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> WordWindows:
        # Append a space to each text so that every word is followed by whitespace.
        words = TokenizedTexts.between_spaces(
            pc.binary_join_element_wise(texts, *pa.array(["", " "], texts.type))
        )
        hashes = words.hashes
        ngram_size = min(_HEAD_WORDS, size)
        window_counts = np.maximum(hashes.lengths() - size + 1, 0)
        window_starts = concat_ranges(hashes.offsets[:-1], window_counts)
        num_ngrams = max(len(hashes.values) - ngram_size + 1, 0)
        ngram_hashes = np.zeros(num_ngrams, dtype=np.uint64)
        for position in range(ngram_size):
            ngram_hashes = (
                ngram_hashes * GOLDEN_GAMMA
                + hashes.values[position : position + num_ngrams]
            )
        minimizers = _sliding_minimum(
            mix64(ngram_hashes) & ~_LOW_32_BITS_MASK
            | np.arange(num_ngrams, dtype=np.uint64),
            size - ngram_size + 1,
        )
        anchors = (minimizers[window_starts] & _LOW_32_BITS_MASK).astype(np.int64)
        return cls(
            words,
            size,
            ngram_size,
            np.repeat(np.arange(len(window_counts)), window_counts),
            window_starts,
            anchors,
        )

    def prefix(self, indices: np.ndarray, level: int) -> np.ndarray:
        """Hash the first ``level`` words of each selected window's suffix, or the whole window if ``level > head``."""
        starts, num_words = (
            (self.anchor[indices], level)
            if level <= self.head
            else (self.first[indices], self.size)
        )
        prefix_hashes = np.full(len(starts), level, dtype=np.uint64)
        for position in range(num_words):
            prefix_hashes = (
                prefix_hashes * GOLDEN_GAMMA
                + self.words.hashes.values[starts + position]
            )
        return mix64(prefix_hashes)

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of the word spans given by ``starts`` and ``lengths``, with one space after every word."""
        data = self.words.text.values.copy()
        words = self.words
        data[words.ends] = ord(" ")
        words_and_gaps = RaggedArray(
            data, np.column_stack([words.starts, words.ends + 1]).ravel()
        ).to_binary()
        selected_words = RaggedArray.from_bytes(
            words_and_gaps.take(2 * concat_ranges(starts, lengths))
        )
        return RaggedArray(
            selected_words.values, selected_words.offsets[lengths_to_offsets(lengths)]
        ).to_binary()


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns each window to a group by its shortest prefix that is not a hot key, starting at level ``shortest``.

    ``crowded`` holds the sorted hashes of the hot prefixes. Identical windows cannot be split by a longer prefix, so a
    hot window is salted across the number of groups given by its entry in ``shares``.
    """

    groups: int
    shortest: int
    crowded: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, size: int, windows_per_group: int
    ) -> PrefixPartitioner:
        """Fit groups of about ``windows_per_group`` windows in one pass over the ``text`` column.

        As in range partitioning, frequencies are estimated from a sample of all windows. They only affect group sizes,
        never results. At most 2^20 hot prefixes (16 MiB) are stored: if there are too many short ones, all prefixes of
        that length are extended.
        """
        ship_package()
        hot_threshold = max(1, windows_per_group // _PREFIXES_PER_GROUP)
        levels = range(1, min(_HEAD_WORDS, size) + 2)
        sample_rate = min(1.0, _SAMPLES_PER_FULL_PREFIX / hot_threshold)

        def sample_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(TaskContext.get().partitionId())
            for batch in batches:
                for rows in iter_text_slices(batch["text"]):
                    windows = WordWindows.of(batch["text"][rows], size)
                    sampled = np.flatnonzero(
                        rng.random(len(windows.first)) < sample_rate
                    )
                    prefixes = np.concatenate(
                        [windows.prefix(sampled, level) for level in levels]
                    ).view(np.int64)
                    yield pa.record_batch(
                        {"level": np.repeat(levels, len(sampled)), "prefix": prefixes}
                    )

        counts_df = (
            texts.select("text")
            .mapInArrow(sample_prefixes, "level long, prefix long")
            .groupBy("level", "prefix")
            .count()
        )
        counts_df = stored(
            counts_df.withColumn(
                "share", ceil(col("count") / (sample_rate * hot_threshold))
            ),
            "prefixes",
        )
        level_stats = (
            counts_df.groupBy("level")
            .agg(F.sum("count"), count_if(col("share") > 1))
            .collect()
        )
        eligible_levels = (
            level
            for level in levels
            if sum(row[2] for row in level_stats if row.level >= level)
            <= _MOST_CROWDED_PREFIXES
        )
        min_level = next(eligible_levels, levels[-1])
        hot_prefixes = counts_df.where(f"share > 1 AND level >= {min_level}").orderBy(
            desc("share"), "prefix"
        )
        hot_prefixes = (
            hot_prefixes.limit(_MOST_CROWDED_PREFIXES)
            .select("prefix", "share")
            .toArrow()
            .sort_by("prefix")
        )
        num_groups = max(
            1,
            math.ceil(
                max((row[1] for row in level_stats), default=0)
                / sample_rate
                / windows_per_group
            ),
        )
        return cls(
            num_groups,
            min_level,
            hot_prefixes["prefix"].to_numpy(),
            hot_prefixes["share"].to_numpy().astype(np.uint64),
        )

    def place(
        self, windows: WordWindows, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's group id and whether it is salted across groups. ``salts`` has one hash per text."""
        is_new_suffix = np.diff(windows.anchor, prepend=-1) != 0
        first_windows = np.flatnonzero(is_new_suffix)
        prefixes = np.zeros(len(first_windows), dtype=np.uint64)
        is_hot = np.ones(len(first_windows), dtype=bool)
        for level in range(self.shortest, windows.head + 1):
            prefixes[is_hot] = windows.prefix(first_windows[is_hot], level)
            is_hot[is_hot] = self._share(prefixes[is_hot]) > 1
        # If a suffix's longest prefix is still hot, partition each of its windows by the hash of the whole window.
        suffix_ids = np.cumsum(is_new_suffix) - 1
        group_ids = (prefixes % np.uint64(self.groups))[suffix_ids]
        hot_windows = np.flatnonzero(is_hot[suffix_ids])
        window_hashes = windows.prefix(hot_windows, windows.head + 1)
        text_indices = windows.text[hot_windows]
        window_salts = (
            windows.first[hot_windows]
            - windows.words.hashes.offsets[text_indices]
            + salts[text_indices]
        ).view(np.uint64)
        bucket_counts = self._share(window_hashes)
        is_salted = np.zeros(len(suffix_ids), dtype=bool)
        group_ids[hot_windows], is_salted[hot_windows] = (
            window_hashes + mix64(window_salts) % bucket_counts
        ) % np.uint64(self.groups), bucket_counts > 1
        return group_ids.astype(np.int32), is_salted

    def _share(self, prefixes: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.ones(len(prefixes), dtype=np.uint64)
        indices = np.searchsorted(self.crowded, prefixes.view(np.int64)).clip(
            max=len(self.crowded) - 1
        )
        return np.where(
            self.crowded[indices] == prefixes.view(np.int64),
            self.shares[indices],
            np.uint64(1),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
