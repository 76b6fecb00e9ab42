"""Jobs for matching, ranking, typo tolerance and autocomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators import fuzzy, matching
from shelfscout.operators.excerpts import ExcerptOptions
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.search import find_fallback_hits, search
from shelfscout.operators.substring import find_substring_matches
from shelfscout.plans import maintenance, serving
from shelfscout.plans.catalog import SEARCH_TABLES, SUGGESTION_TABLES
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.queries.inputs import ShopDataset


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked, highlighted hits for each request from stored indexes, with fuzzy fallback."""
    dataset = ShopDataset(spark, data_dir)
    dataset.build(SEARCH_TABLES, dataset.config)
    index = StoredIndex(dataset.store.snapshot(), dataset.config)
    return serving.answer_requests(
        index, dataset.read("search_requests"), dataset.store.root
    )


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the endpoint's JSON response for each request to an output directory."""
    dataset = ShopDataset(spark, data_dir)
    return serving.write_responses(
        dataset.index, dataset.read("search_requests"), dataset.store.root
    )


def search_with_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits for each request, applying synonym rules at both index and query time."""
    dataset = ShopDataset(spark, data_dir)
    dataset.build(SEARCH_TABLES, dataset.synonym_config)
    index = StoredIndex(dataset.store.snapshot(), dataset.synonym_config)
    return serving.answer_requests(
        index, dataset.read("search_requests"), dataset.store.root, ["name"]
    )


def search_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits for each request from stored indexes plus an uncompacted increment."""
    dataset = ShopDataset(spark, data_dir)
    dataset.build(SEARCH_TABLES, dataset.config)
    index = maintenance.apply_changes(dataset.store, dataset.read("product_changes"))
    columns = ["name", "price_cents", "in_stock"]
    return serving.answer_requests(
        index, dataset.read("search_requests"), None, columns, excerpt=None
    )


def load_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from raw records, then return hits for each request."""
    dataset = ShopDataset(spark, data_dir)
    records = dataset.read("catalog_records")
    search_log = dataset.read("search_requests")
    return serving.load_and_answer(dataset.store, records, search_log, dataset.config)


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top full-text hits for each request, without fallback or snippets."""
    dataset = ShopDataset(spark, data_dir)
    hits = search(dataset.index, dataset.requests, ["name", "in_stock"], fallback=False)
    return hits.select("request_id", "pos", "id", "name", "in_stock", "rank")


def search_unranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unranked subset of the matches for each request, ignoring category filters."""
    dataset = ShopDataset(spark, data_dir)
    requests = dataset.requests.drop("category")
    return search(
        dataset.index, requests, ["name"], fallback=False, ranked=False
    ).selectExpr(
        "request_id",
        "pos AS slot",
        "id",
        "name",
        "double(rank) AS rank",
        "'' AS snippet",
    )


def highlight_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a description snippet for each full-text hit, with query terms highlighted."""
    dataset = ShopDataset(spark, data_dir)
    hits = search(dataset.index, dataset.requests, (), ExcerptOptions(), fallback=False)
    return hits.select("request_id", "id", "snippet", "shown")


def highlight_with_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snippets with synonym rules applied, highlighting every word of a rewritten phrase."""
    dataset = ShopDataset(spark, data_dir)
    index = CatalogTables(dataset.products, dataset.synonym_config)
    hits = search(index, dataset.requests, (), ExcerptOptions(), fallback=False)
    return hits.select("request_id", "id", "snippet", "shown")


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products that match each probe term."""
    dataset = ShopDataset(spark, data_dir)
    return matching.match_terms(dataset.index, dataset.read("probe_terms"))


def rank_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products that match each probe term, with their cover density rank."""
    dataset = ShopDataset(spark, data_dir)
    return matching.match_terms(dataset.index, dataset.read("probe_terms"), ranked=True)


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each probe term as an exact phrase."""
    dataset = ShopDataset(spark, data_dir)
    return matching.find_phrase_occurrences(dataset.index, dataset.read("probe_terms"))


def substring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose name or description contains each probe term as a raw substring."""
    dataset = ShopDataset(spark, data_dir)
    return find_substring_matches(dataset.products, dataset.read("probe_terms"))


def compare_matchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report comparing substring and full-text matches for each probe term."""
    dataset = ShopDataset(spark, data_dir)
    index = dataset.build({"products", "postings"}, dataset.config)
    return serving.compare_matchers(
        index, dataset.read("probe_terms"), dataset.store.root
    )


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product names that fuzzy-match each probe term."""
    dataset = ShopDataset(spark, data_dir)
    return fuzzy.fuzzy_match_terms(
        CatalogTables(dataset.products), dataset.read("probe_terms")
    )


def fuzzy_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by name similarity for requests with no full-text hits."""
    dataset = ShopDataset(spark, data_dir)
    hits = find_fallback_hits(dataset.index, dataset.requests, ["name"])
    return hits.select("request_id", "pos", "id", "name", "rank")


def approx_fuzzy_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cheaper fuzzy fallback: similarities are exact, but a few candidates may be missed."""
    dataset = ShopDataset(spark, data_dir)
    hits = find_fallback_hits(dataset.index, dataset.requests, approximate=True)
    return hits.select("request_id", "pos", "id", "rank")


def suggest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store name suggestions for each autocomplete request."""
    dataset = ShopDataset(spark, data_dir)
    index = dataset.build(SUGGESTION_TABLES)
    return serving.suggest_for_requests(
        index, dataset.read("suggest_requests"), dataset.store.root
    )


def search_as_you_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggestions and hits from the stored tables for each pause in typing."""
    dataset = ShopDataset(spark, data_dir)
    index = dataset.build(SEARCH_TABLES | SUGGESTION_TABLES, dataset.config)
    keystrokes = dataset.read("suggest_requests")
    search_log = dataset.read("search_requests")
    return serving.answer_typing(index, keystrokes, search_log, dataset.store.root)


def replay_search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time hits for each request, using the catalog as of the request time."""
    dataset = ShopDataset(spark, data_dir)
    changes = dataset.read("product_changes")
    search_log = dataset.read("search_requests")
    return serving.replay_history(
        dataset.index, changes, search_log, dataset.store.root
    )
