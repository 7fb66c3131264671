"""Jobs that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from tallywick.llm.chat import format_conversations
from tallywick.llm.decontamination import BenchmarkSearch
from tallywick.llm.extraction import extract_main_text
from tallywick.llm.filter_audit import (
    ExactDuplicateFilter,
    FilterAttribution,
    has_few_distinct_words,
    has_few_words,
    has_many_capitals,
    has_symbols,
)
from tallywick.llm.hard_negatives import HardNegativeMiner
from tallywick.llm.lines import drop_repeated_lines, strip_host_boilerplate
from tallywick.llm.near_duplicates import NearDuplicateDetector
from tallywick.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tallywick.llm.quality import CompressionClassifier
from tallywick.llm.substrings import SubstringDeduplicator
from tallywick.llm.tables import read_corpus_table
from tallywick.llm.text_measures import (
    MEASURES,
    is_short_or_repetitive,
    with_text_measures,
)
from tallywick.llm.toxicity import ToxicSpanTagger
from tallywick.llm.training import in_fold
from tallywick.llm.warc import WarcArchive
from tallywick.operators.joins import salted_join
from tallywick.session import make_unique_path, stored

__all__ = [
    "benchmark_leaks",
    "filter_order_audit",
    "formatted_conversations",
    "hard_negative_triples",
    "near_duplicate_classes",
    "packed_piece_places",
    "packed_sequences",
    "page_archive_audit",
    "page_main_texts",
    "quality_rule_verdicts",
    "quality_scores",
    "repeated_line_removal",
    "repeated_passage_removal",
    "toxicity_scores",
]

ANCHOR_PREDICATE = "vec_id % 100 = 0"
END_OF_DOCUMENT_ID = 2
# The number of folds and the index of the fold held out from training.
QUALITY_HOLDOUT = 3, 1
TOXICITY_HOLDOUT = 5, 0


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned-text digest."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third of the labels is held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_HOLDOUT).alias("held_out")
    scored = fit_quality_classifier(docs, data_dir).score(docs)
    return scored.select("doc_id", held_out, "score", "predicted", "compression_gain")


def page_archive_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page as a WARC record, read the archive back and return each payload's size and digest."""
    archive = WarcArchive(spark, output_dir or make_unique_path(spark, "archive"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    payload_stats = [
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("found"),
    ]
    records = archive.read().select(
        "page_id", "record_type", "refers_to", "payload_digest", *payload_stats
    )
    records = stored(records, "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = (
        records.where("record_type = 'response'")
        .withColumn("payload_digest", col("found"))
        .select(columns)
    )
    payload_lookup = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload_bytes"
    ).distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    return responses.union(
        salted_join(
            revisits, payload_lookup, ["refers_to", "payload_digest"], "left"
        ).select(columns)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text, with its token ids and loss mask."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination by listing the benchmark items found in each document."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated = BenchmarkSearch().mark(docs, benchmark_items)
    return annotated.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.containment), 0D) AS containment",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents. ``class_id`` is the id of the document to keep in each cluster.

    ``kept`` is based on the id, so it is true for all duplicate rows of that document. ``NearDuplicates.drop``
    keeps only one.
    """
    clusters = NearDuplicateDetector().classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive or mostly boilerplate from their source."""
    docs_with_metrics = strip_host_boilerplate(
        with_text_measures(read_corpus_table(spark, data_dir, "documents"))
    )
    failed = is_short_or_repetitive()
    flag_columns = [
        failed.alias("base_failed"),
        (~failed & ~col("depleted")).alias("kept"),
    ]
    return docs_with_metrics.select(
        "doc_id", *MEASURES, *flag_columns, "n_dropped", "dropped_chars"
    )


def packed_piece_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each piece's position and token id checksum."""
    return compute_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return the token ids of each sequence."""
    pieces = tokenize_pieces(
        read_corpus_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
    )
    return assemble_sequences(pack_pieces(pieces))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and tag its toxic spans. One fifth of the labels is held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", *TOXICITY_HOLDOUT)
    tagged = ToxicSpanTagger.fit(docs, labels.where(~held_out)).tag(docs)
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_spans"
    )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-source removal counts for all 120 orders of five filters, with each filter's Shapley attribution.

    The filters reject short texts (A), repetitive texts (B), excessive uppercase (C), symbols (D) and exact
    duplicates (E).
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    filters = {
        "A": has_few_words("text"),
        "B": has_few_distinct_words("text"),
        "C": has_many_capitals("text"),
        "D": has_symbols("text"),
        "E": ExactDuplicateFilter("text"),
    }
    label_predicates = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    return FilterAttribution.of(
        docs, filters, "source", labels, label_predicates
    ).steps(separator="")


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchors: str = ANCHOR_PREDICATE
) -> DataFrame:
    """For each anchor and each of its top five positives, find the five negatives scoring closest below the positive.

    ``anchors`` is a SQL predicate that selects the anchor rows. All rows are searched as candidates.
    """
    return HardNegativeMiner().mine(
        read_corpus_table(spark, data_dir, "embeddings"), expr(anchors)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first; return word counts and a cleaned-text digest."""
    cleaned = SubstringDeduplicator().remove(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit the quality classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return CompressionClassifier.fit(
        docs, labels.where(~in_fold("doc_id", *QUALITY_HOLDOUT))
    )


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Compute the packing layout of ``docs``, replacing token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_pieces(docs, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def equivalent_sql(job: str) -> str:
    """Return the reference DuckDB query for a job expressible in SQL. Tests compare the job's output against it."""
    return (
        files("tallywick.llm").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
    )
