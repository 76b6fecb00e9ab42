"""Tests for shuffle and disk usage when building and reading stored indexes."""

import pytest
from shelfscout.plans import catalog, maintenance
from shelfscout.queries.inputs import ShopDataset
from shelfscout.sources import layouts
from shelfscout.sources.layouts import repartition_into_segments
from shelfscout.sources.scratch import measure
from tests.comparing import assert_rows, get_physical_plan, settings


@pytest.fixture
def tables(spark, shop):
    return ShopDataset(spark, shop.folder)


@pytest.mark.parametrize("table", ["name_trigrams", "folded_trigrams"])
def test_trigram_layout_enables_page_skipping_without_shuffling_entries(
    spark, store, table
):
    products_df = spark.range(20_000).selectExpr(
        "id",
        "if(id = 7, 'milk', md5(string(id))) name",
        "'Dairy' category",
        "true in_stock",
    )
    index = maintenance.build(store, products_df, tables={"names", table})
    name_files_df = (
        index.table(table).selectExpr("name", "input_file_name()").distinct()
    )
    assert name_files_df.count() == 20_000
    entries_df = catalog.derive(
        table, repartition_into_segments(measure(index.names), "name"), index.config
    )
    assert (
        get_physical_plan(catalog.TABLES[table].layout.arrange(entries_df)).count(
            "Exchange"
        )
        == 1
    )

    result_df = index.look_up(table, ["ilk"]).select("name")
    assert result_df.collect() == [("milk",)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < scan.metrics().apply("numOutputRows").value()
        < index.table(table).count() / 4
    )


def test_compaction_keeps_each_name_in_one_file(tables):
    tables.build({"products", *catalog.NAME_TABLES})
    uncompacted_index = maintenance.apply_changes(
        tables.store, tables.read("product_changes")
    )
    entries_df = maintenance.compact(tables.store).table("name_trigrams")
    assert_rows(
        entries_df, map(tuple, uncompacted_index.table("name_trigrams").collect())
    )
    name_files_df = entries_df.selectExpr("name", "input_file_name()").distinct()
    assert name_files_df.count() == entries_df.select("name").distinct().count()


def test_pending_edits_do_not_shuffle_trigram_entries(spark, tables):
    tables.build({"products", *catalog.NAME_TABLES})
    index = maintenance.apply_changes(tables.store, tables.read("product_changes"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        entries_df = index.table("name_trigrams")
        assert "hashpartitioning" not in get_physical_plan(entries_df)
    expected_df = catalog.derive("name_trigrams", index.names, index.config)
    assert_rows(entries_df, map(tuple, expected_df.collect()))


def test_large_key_set_is_summarized_as_single_range_predicate(spark):
    keys_df = spark.range(900).selectExpr(
        "array('1', 'a', 'm', 'é')[int(id % 4)] || id AS lexeme"
    )
    _, in_range = catalog.TABLES["postings"].layout.summarize(keys_df)
    assert keys_df.filter(in_range).count() == 900 and " OR " not in str(in_range)


def test_equal_postings_are_grouped_into_bounded_lists_before_shuffle(spark):
    entries_df = spark.range(6000).selectExpr(
        "'milk' AS lexeme",
        "id DIV 2 AS id",
        "array(array(1, 23), array(12, 3), NULL)[int(id % 3)] AS positions",
    )
    arranged_df = catalog.TABLES["postings"].layout.arrange(entries_df)
    assert sorted(map(repr, arranged_df.collect())) == sorted(
        map(repr, entries_df.collect())
    )
    sizes = [
        len(row.id)
        for row in layouts._collect_within_partitions(entries_df, "id").collect()
    ]
    assert len(sizes) < 200 and max(sizes) <= 64


def test_compaction_does_not_materialize_search_documents(tables, scratch):
    tables.build({"products", "lexeme_statistics"}, tables.config)
    maintenance.apply_changes(tables.store, tables.read("product_changes"))
    scratch.tables.clear()
    assert maintenance.compact(tables.store).table("lexeme_statistics").count()
    assert not any(
        "lexemes" in df.columns for df in scratch.tables + scratch.checkpoints
    )


def test_trigram_sort_key_excludes_name(tables):
    entries_df = catalog.derive("folded_trigrams", tables.index.names, tables.config)
    plan = get_physical_plan(
        catalog.TABLES["folded_trigrams"].layout.arrange(entries_df)
    )
    (sort_node,) = [line for line in plan.splitlines() if "Sort [trigram" in line]
    assert "name#" not in sort_node
