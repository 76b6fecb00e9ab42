"""Jobs that build, profile and maintain the stored indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators import indexing, statistics
from shelfscout.plans import maintenance
from shelfscout.queries.inputs import ShopDataset


def build_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index from lexemes to products, with positions and weights."""
    dataset = ShopDataset(spark, data_dir)
    return dataset.build({"postings"}, dataset.config).table("postings")


def rebuild_with_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index with the base configuration, then rebuild it with synonyms."""
    dataset = ShopDataset(spark, data_dir)
    dataset.build({"products", "postings"}, dataset.config)
    return maintenance.install_synonyms(
        dataset.store, dataset.read("synonym_lines")
    ).table("postings")


def index_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the postings added, removed or updated by product changes alongside the index."""
    dataset = ShopDataset(spark, data_dir)
    dataset.build({"postings"}, dataset.config)
    return maintenance.publish_delta(dataset.store, dataset.read("product_changes"))


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply product changes as daily increments and return the compacted inverted index."""
    dataset = ShopDataset(spark, data_dir)
    dataset.build({"postings"}, dataset.config)
    maintenance.apply_changes(
        dataset.store, dataset.read("product_changes"), daily=True
    )
    return maintenance.compact(dataset.store).table("postings")


def lexeme_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexeme's document and total frequencies and store them with the index."""
    dataset = ShopDataset(spark, data_dir)
    return dataset.build({"postings", "lexeme_statistics"}, dataset.config).table(
        "lexeme_statistics"
    )


def approx_common_lexemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lexemes in roughly 2% or more of products: hot index keys and likely stop words."""
    dataset = ShopDataset(spark, data_dir)
    return statistics.approx_common_lexemes(
        indexing.search_documents(dataset.products, dataset.config)
    )


def name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a table of distinct names with their folded forms and product counts."""
    dataset = ShopDataset(spark, data_dir)
    names = indexing.build_name_dictionary(indexing.name_counts(dataset.products))
    return dataset.publish("name_dictionary", names)


def name_trigram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the trigram index of product names for fuzzy matching."""
    return ShopDataset(spark, data_dir).build({"name_trigrams"}).table("name_trigrams")


def folded_trigram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the trigram index of accent-folded product names for autocomplete."""
    return (
        ShopDataset(spark, data_dir).build({"folded_trigrams"}).table("folded_trigrams")
    )


def trigram_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names and products per trigram and store the counts with the trigram index."""
    index = ShopDataset(spark, data_dir).build({"name_trigrams", "trigram_statistics"})
    return index.table("trigram_statistics")


def precompute_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store autocomplete suggestions for every word prefix of up to four characters."""
    return (
        ShopDataset(spark, data_dir)
        .build({"suggestion_lists"})
        .table("suggestion_lists")
    )
