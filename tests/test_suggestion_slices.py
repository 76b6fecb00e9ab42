"""Tests that autocomplete sorts only candidate names that could rank in the top k."""

from shelfscout import tuning
from shelfscout.operators import suggest
from shelfscout.operators.index import CatalogTables
from tests import test_search_queries as search_checks
from tests.comparing import settings


def test_prunes_candidates_before_top_k_sort(spark, monkeypatch):
    products = spark.range(3000).selectExpr(
        "'tea tea ' || id name", "'' category", "true in_stock"
    )
    requests = spark.createDataFrame([("ea", 3)], "prefix string, max_hits int")
    sorted_row_counts = []
    original_top_k = suggest.top_k

    def spy_top_k(df, *args):
        sorted_row_counts.append(df.count())
        return original_top_k(df, *args)

    monkeypatch.setattr(suggest, "top_k", spy_top_k)
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 500}):
        actual = suggest.with_suggestions(CatalogTables(products), requests).first()
    assert actual.names == ["tea tea 0", "tea tea 1", "tea tea 2"]
    assert sum(sorted_row_counts) < 600


def test_slicing_preserves_all_suggestions(spark, run, shop):
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 5000}):
        search_checks.test_suggest_names(run, shop)
