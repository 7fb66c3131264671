"""Schemas and reader for the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources import tables

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": tables.SCHEMAS["documents"],
    "embeddings": tables.SCHEMAS["embeddings"],
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        tables.build_table_path(data_dir, table_name)
    )
