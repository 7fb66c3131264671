"""Word statistics for a text corpus. Text is tokenised on Unicode whitespace, without normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, length, size, transform

from tallywick.functions.containers import build_map, filter_entries_above, top_entries
from tallywick.functions.text import words
from tallywick.sources.tables import read_table

__all__ = ["distinct_words_in_order", "longest_words", "word_frequency"]


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's frequency in the corpus and its length in code points."""
    words_df = read_table(spark, data_dir, "documents").select(
        explode(words("text")).alias("word")
    )
    return words_df.groupBy("word").agg(
        F.count("*").alias("frequency"), length("word").alias("length")
    )


def distinct_words_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and its distinct words in order of first occurrence."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", words("text").alias("words")
    )
    return documents_df.selectExpr(
        "doc_id", "size(words) AS word_count", "array_distinct(words) AS distinct_words"
    )


def longest_words(
    spark: SparkSession, data_dir: str, longer_than: int = 10, count: int = 3
) -> DataFrame:
    """Count each document's distinct long words and list its longest words, breaking ties by code point order."""
    documents_df = read_table(spark, data_dir, "documents")
    documents_df = documents_df.select(
        "doc_id", array_distinct(words("text")).alias("words")
    )
    word_lengths_df = documents_df.withColumn(
        "lengths", build_map("words", transform("words", lambda word: length(word)))
    )
    return word_lengths_df.select(
        "doc_id",
        size(filter_entries_above("lengths", longer_than)).alias("long_words"),
        top_entries("lengths", count)["key"].alias("longest"),
    )
