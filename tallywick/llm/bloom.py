"""Size-bounded Bloom filters that avoid shuffling rows whose join key cannot match.

Each hash sets four bits in one 64-bit word (Putze et al., 2007), so a filter is built with a simple aggregation and
probed with a single lookup. A higher load increases the false positive rate but never causes false negatives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallywick.llm.frames import left_join_as_struct, unique_column_name
from tallywick.operators.joins import get_broadcast_threshold

_HASH_BIT_OFFSETS = (40, 46, 52, 58)
# The false positive rate is about 3% at the target load and about one third at the maximum load.
_KEYS_PER_WORD = 8
_MAX_KEYS_PER_WORD = 24
_JOINED_WORD_BYTES = 32


def split_by_bloom_filter(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a ``key`` in the materialised ``lookup_df`` and rows that cannot.

    Both keys must have the same type, and matching is null-safe. If there are too many lookup keys for a filter within
    ``spark.tallywick.broadcastBytes``, all rows are returned in the first DataFrame.
    """
    num_keys = lookup_df.count()
    num_words = _filter_word_count(
        num_keys, get_broadcast_threshold(df.sparkSession) // _JOINED_WORD_BYTES
    )
    if num_keys > num_words * _MAX_KEYS_PER_WORD:
        return df, df.where(lit(False))
    hash_col, word_col, bits_col = (
        unique_column_name(df, prefix) for prefix in ("hash", "word", "bits")
    )
    bloom_df = _words(lookup_df, xxhash64("key"), num_words).toDF(word_col, bits_col)
    probe_df = df.withColumn(hash_col, xxhash64(join_key))
    probe_df = probe_df.join(
        broadcast(bloom_df),
        col(hash_col).bitwiseAND(num_words - 1) == col(word_col),
        "left",
    )
    may_match = (
        col(bits_col)
        .bitwiseAND(_bit_mask(col(hash_col)))
        .eqNullSafe(_bit_mask(col(hash_col)))
    )
    return probe_df.where(may_match).drop(hash_col, word_col, bits_col), probe_df.where(
        ~may_match
    ).drop(hash_col, word_col, bits_col)


def bloom_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Apply ``left_join_as_struct`` with a Bloom prefilter, for a materialised lookup table that matches few rows.

    Rows rejected by the filter are not shuffled, but ``df`` is scanned twice.
    """
    candidate_df, unmatched_df = split_by_bloom_filter(df, join_key, lookup_df)
    null_struct = lit(None).cast(lookup_df.drop("key").schema.toNullable())
    return left_join_as_struct(candidate_df, join_key, lookup_df, output_col).union(
        unmatched_df.withColumn(output_col, null_struct)
    )


def build_bloom_filter(df: DataFrame, hashes: Column) -> np.ndarray:
    """Build a filter for ``may_hold`` from a column of 64-bit hashes, capped at ``spark.tallywick.broadcastBytes``."""
    num_words = _filter_word_count(
        df.count(), get_broadcast_threshold(df.sparkSession) // 8
    )
    nonzero_words = _words(df, hashes, num_words).toArrow()
    words = np.zeros(num_words, dtype=np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def may_hold(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned hashes for membership in the filter. False positives are possible, false negatives are not."""
    words = bloom_filter[hashes & (len(bloom_filter) - 1)]
    may_match = np.ones(len(hashes), dtype=np.uint64)
    for shift in _HASH_BIT_OFFSETS:
        may_match &= words >> ((hashes >> shift) & 63)
    return may_match.astype(bool)


def _filter_word_count(num_keys: int, max_words: int) -> int:
    """Return a power-of-two word count sized for ``num_keys``, capped at the largest one ``max_words`` allows."""
    return 1 << min(
        (num_keys // _KEYS_PER_WORD).bit_length(), max(max_words, 1).bit_length() - 1
    )


def _words(df: DataFrame, hashes: Column, num_words: int) -> DataFrame:
    return df.groupBy(hashes.bitwiseAND(num_words - 1).alias("word")).agg(
        bit_or(_bit_mask(hashes)).alias("bits")
    )


def _bit_mask(hashes: Column) -> Column:
    mask = lit(0).cast("long")
    for shift in _HASH_BIT_OFFSETS:
        bit_index = shiftrightunsigned(hashes, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return mask
