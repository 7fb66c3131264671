"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns, including extra columns of any
name. Null text is treated as empty, ids may be null or duplicated, and empty input produces empty output. Text is
never truncated, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallywick.__main__ import main
from tallywick.functions.columns import as_columns
from tallywick.llm.decontamination import BenchmarkSearch
from tallywick.llm.jobs import fit_quality_classifier, compute_packing_layout
from tallywick.llm.lines import drop_repeated_lines
from tallywick.llm.near_duplicates import NearDuplicateDetector
from tallywick.llm.tables import read_corpus_table
from tallywick.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below 0.5. If there are no labels, keep all rows.

    Null and empty texts favour neither compression dictionary. They share one score, so all are kept or all dropped.
    """
    scored_df = fit_quality_classifier(docs, sf_dir).score(_pack_row(docs))
    return _restore_columns(scored_df.where("predicted = 1"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``. No rows are dropped."""
    return _restore_columns(
        drop_repeated_lines(_pack_row(docs)), docs, n_chars=length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster. Empty texts form one cluster."""
    return NearDuplicateDetector().drop(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts and uncontaminated duplicate rows are kept.

    Items shorter than five words are ignored because they can match clean documents by chance.
    """
    return BenchmarkSearch(min_item_words=5).drop(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a 1,024-token sequence. Empty text counts as a one-token chunk."""
    return compute_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all non-text columns in a struct so output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct(*as_columns(docs.drop("text").columns)).alias("row")
    )


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs``, taking the text from ``result_df`` and applying any ``overrides``."""
    overrides["text"] = col("text")
    return result_df.select(
        *[overrides.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


if __name__ == "__main__":
    main(jobs={"pipeline": run}, default_job="pipeline")
