"""Tests for which stored tables a job reads and how much data it scans."""

import re

import pytest
from pyspark.sql import functions as F

from shelfscout import TextConfig
from shelfscout.operators import fuzzy
from shelfscout.operators.matching import build_match_probes, find_matching_pairs
from shelfscout.operators.requests import with_scope
from shelfscout.operators.synonyms import build_base_config
from shelfscout.plans import catalog, maintenance, stored_index
from shelfscout.plans.catalog import SEARCH_TABLES, SUGGESTION_TABLES
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.queries.inputs import ShopDataset
from tests.comparing import assert_rows, get_physical_plan, settings
from tests.test_scale_paths import NO_BROADCAST_CONF


@pytest.fixture(scope="module")
def tables(spark, shop):
    return ShopDataset(spark, shop.folder)


@pytest.fixture(scope="module")
def index(tables):
    return tables.build(SEARCH_TABLES | SUGGESTION_TABLES, tables.config)


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Provide a function that runs a job and returns its result and physical plans.

    The plans cover every checkpoint and the final result. The test fails if the job derives a
    table instead of reading it from the stored index.
    """

    def run_and_capture_plans(job):
        plans, dataframe_cls = [], type(spark.range(0))
        original_checkpoint = dataframe_cls.checkpoint

        def checkpoint_spy(df):
            plans.append(get_physical_plan(df))
            return original_checkpoint(df)

        long_metadata_conf = {"spark.sql.maxMetadataStringLength": 2000}
        with monkeypatch.context() as patch, settings(spark, long_metadata_conf):
            patch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
            patch.setattr(
                stored_index, "derive", lambda name, *_: pytest.fail(f"Derived {name}")
            )
            result_df = job()
            return result_df, "\n".join([*plans, get_physical_plan(result_df)])

    return run_and_capture_plans


def find_file_scans(plans, table):
    return [
        line
        for line in plans.splitlines()
        if "FileScan" in line and f"/{table}/part=" in line
    ]


def test_small_batch_prunes_buckets_and_does_not_rewrite_base_tables(
    tables, store, shop, plans_of
):
    changes_df = tables.read("product_changes")
    first_id, second_id = sorted(
        {change["product_id"] for change in shop.valid_changes}
    )[:2]
    other_changes_df = changes_df.filter(~F.col("product_id").isin(first_id, second_id))
    base_tables = {"products", "postings", "names"}
    base_snapshot = maintenance.merge_changes(
        store, tables.products, other_changes_df, tables.config, base_tables
    ).snapshot
    maintenance.apply_changes(store, changes_df.filter(F.col("product_id") == first_id))
    batch_df = changes_df.filter(F.col("product_id") == second_id)
    _, plans = plans_of(lambda: maintenance.apply_changes(store, batch_df) and batch_df)
    for table in (catalog.COMPACTED_EDITS, catalog.PENDING_EDITS):
        bucket_bounds = [
            re.findall(r"ThanOrEqual\(id_bucket,(\d+)\)", scan)
            for scan in find_file_scans(plans, table)
        ]
        assert bucket_bounds and all(len(set(bounds)) == 1 for bounds in bucket_bounds)

    maintenance.compact_if_needed(
        store, max_increments=2, max_share=1.0, keep_versions=1
    )
    assert not store.superseded_folders()
    index = StoredIndex(store.snapshot())
    assert index.pending_increments == 1
    assert all(
        index.snapshot.folders(table) == base_snapshot.folders(table)
        for table in base_tables
    )
    assert_rows(index.products, shop.changed_catalog.products)
    assert_rows(index.table("postings"), shop.changed_catalog.postings())


def test_shuffled_matching_filters_pairs_in_first_join(spark, tables):
    with settings(spark, NO_BROADCAST_CONF):
        corpus, batch = tables.index.prepare(tables.requests)
        probes = build_match_probes(corpus, batch.searches)
        plan = get_physical_plan(
            find_matching_pairs(corpus.documents, probes, ranked=False)
        )
    (first_join,) = [line for line in plan.splitlines() if "SortMergeJoin [key" in line]
    assert "_bitmap" in first_join and "scope" in first_join


def test_per_name_limit_is_applied_before_shuffle(spark, index, tables, plans_of):
    requests_df = with_scope(tables.requests)
    with settings(spark, NO_BROADCAST_CONF):
        _, plans = plans_of(lambda: fuzzy.find_similar_products(index, requests_df, 20))
    exchange_pattern = r"Exchange hashpartitioning\(name#\d+, scope#\d+, \d+\).*\n(.*)"
    child_nodes = re.findall(exchange_pattern, plans)
    assert child_nodes and all(
        re.search("WindowGroupLimit .* Partial", node) for node in child_nodes
    )


def test_stop_words_are_deduplicated(spark):
    duplicates_df = spark.range(200_001).selectExpr("'the' AS word")
    assert build_base_config(duplicates_df) == TextConfig(stop_words=frozenset({"the"}))
