"""Jobs that train, store and apply machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.learning import categories, relevance, synonym_mining
from shelfscout.queries.inputs import ShopDataset


def learn_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn relevance weights for matches in the name, brand, category and description fields."""
    dataset = ShopDataset(spark, data_dir)
    return relevance.learn_field_weights(
        dataset.graded_pairs, dataset.config, dataset.store
    )


def learn_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of relevance for each held-out query-product pair."""
    dataset = ShopDataset(spark, data_dir)
    return relevance.score_held_out_pairs(
        dataset.graded_pairs, dataset.config, dataset.store
    )


def predict_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subcategory for each unlabeled or held-out product."""
    dataset = ShopDataset(spark, data_dir)
    return categories.predict_subcategories(dataset.products, dataset.store)


def predict_request_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely category for each unfiltered or held-out request."""
    dataset = ShopDataset(spark, data_dir)
    return categories.predict_request_categories(
        dataset.requests, dataset.products, dataset.store
    )


def learn_synonym_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine new synonym rules with supporting evidence and export them as a synonym file."""
    dataset = ShopDataset(spark, data_dir)
    search_log = dataset.read("search_requests")
    rules = synonym_mining.propose_rules(
        dataset.index, search_log, dataset.synonym_config
    )
    return synonym_mining.publish_rules(rules, dataset.store)
