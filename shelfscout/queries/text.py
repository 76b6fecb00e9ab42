"""Text analysis queries for products, search requests and synonym rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.text import strip_accents
from shelfscout.operators import indexing, requests, synonyms
from shelfscout.queries.inputs import ShopDataset


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each product's name, brand and description."""
    folded_cols = [
        strip_accents(F.col(name)).alias(name)
        for name in ("name", "brand", "description")
    ]
    return ShopDataset(spark, data_dir).products.select("id", *folded_cols)


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split searchable fields into numbered words, hyphenated compounds and compound parts."""
    return indexing.field_tokens(ShopDataset(spark, data_dir).products)


def tokenize_special_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract special tokens and their types.

    Covers addresses, paths, markup, versions, signed numbers and alphanumeric compounds.
    """
    return indexing.extract_special_tokens(ShopDataset(spark, data_dir).products)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the table that maps each distinct catalogue token to its lexeme."""
    dataset = ShopDataset(spark, data_dir)
    return dataset.publish(
        "vocabulary", indexing.build_vocabulary(dataset.products, dataset.config)
    )


def build_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the search documents: each product's lexemes with position and weight."""
    dataset = ShopDataset(spark, data_dir)
    entries = indexing.build_document_entries(dataset.products, dataset.config)
    return dataset.publish("document_entries", entries.drop("replaced"))


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexemes and positions of each request, analysed as plain text."""
    dataset = ShopDataset(spark, data_dir)
    return requests.analyze_request_texts(
        dataset.read("search_requests"), dataset.config
    )


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the search log, drop blank requests and fill in defaults."""
    return ShopDataset(spark, data_dir).requests


def parse_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's phrases, exclusions and alternatives into a table of clause lexemes."""
    dataset = ShopDataset(spark, data_dir)
    return requests.build_clause_table(dataset.requests, dataset.config)


def parse_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the synonym file into lexeme rules, with a status for each line."""
    return ShopDataset(spark, data_dir).synonym_rules


def resolve_synonym_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each synonym rule transitively to its final target, and flag cycles."""
    return synonyms.resolve_chains(ShopDataset(spark, data_dir).synonym_rules)


def apply_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search documents with synonym phrases replaced by their targets."""
    dataset = ShopDataset(spark, data_dir)
    return indexing.build_document_entries(dataset.products, dataset.synonym_config)
