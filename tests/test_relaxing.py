"""Test that query relaxation only drops words from requests that still have no results."""

from shelfscout.operators import recall
from shelfscout.operators.index import CatalogTables
from tests.comparing import assert_rows


def test_relaxation_skips_requests_with_results(spark, monkeypatch):
    empty_columns = (
        f"'' AS {name}" for name in ("brand", "category", "subcategory", "description")
    )
    products_df = spark.range(3).selectExpr(
        "id", "'big red jam' AS name", "true AS in_stock", *empty_columns
    )
    requests_df = spark.createDataFrame(
        [(1, "big red jam"), (2, "odd red jam")], ["request_id", "q"]
    )
    probed_words = []
    original_containment_probes = recall.containment_probes

    def containment_probes_spy(searches_df, *args):
        probed_words.extend(row.words for row in searches_df.collect())
        return original_containment_probes(searches_df, *args)

    monkeypatch.setattr(recall, "containment_probes", containment_probes_spy)
    result_df = recall.relax_requests(CatalogTables(products_df), requests_df)
    assert_rows(result_df, [(2, ["jam", "red"], ["odd"], 3)])
    assert probed_words == [["big", "jam", "red"], ["jam", "red"]]
