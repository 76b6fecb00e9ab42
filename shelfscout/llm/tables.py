"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.sources.files import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def has_corpus_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Location(spark, f"{data_dir}/{table}.parquet").exists()


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    location = Location(spark, f"{data_dir}/{table}.parquet").require(table)
    return spark.read.schema(SCHEMAS[table]).parquet(location.path)
