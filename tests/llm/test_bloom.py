"""Tests that Bloom filters have no false negatives, have few false positives and respect the broadcast limit."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col, xxhash64

from tallywick.llm.bloom import build_bloom_filter, may_hold, split_by_bloom_filter
from tallywick.operators.joins import BROADCAST_CONFIG_KEY
from tallywick.session import session_settings


def test_split_preserves_all_rows_and_has_no_false_negatives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS id", "1 AS _hash", "2 AS _word", "3 AS _bits"
    )
    keys_df = df.where("id IS NULL OR id % 10 = 0").selectExpr("id AS key")
    candidates, rejected = (
        split_df.collect() for split_df in split_by_bloom_filter(df, col("id"), keys_df)
    )
    assert len(candidates) + len(rejected) == 20_000 and {
        *candidates,
        *rejected,
    } == set(df.collect())
    assert (
        all(row.id and row.id % 10 for row in rejected)
        and len(candidates) < 2000 + 0.05 * 18_000
    )


def test_split_handles_empty_and_oversized_key_sets(spark, nothing_fits_a_broadcast):
    df = spark.range(100)
    keys_df = df.selectExpr("id AS key")
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, col("id"), keys_df.where("key < 0"))
    ] == [0, 100]
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, col("id"), keys_df.where("key < 50"))
    ] == [100, 0]


def test_filter_built_in_spark_can_be_probed_in_numpy(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    hashes = hashes_df.toArrow().sort_by("id")["hash"].to_numpy().view(np.uint64)
    is_candidate = may_hold(
        build_bloom_filter(hashes_df.where("id < 4000"), col("hash")), hashes
    )
    assert is_candidate[:4000].all() and is_candidate[4000:].mean() < 0.05
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "1500"}):
        small_filter = build_bloom_filter(hashes_df.where("id < 4000"), col("hash"))
    assert small_filter.nbytes <= 1500 and may_hold(small_filter, hashes[:4000]).all()
