"""Tests for publishing, querying, updating and reindexing a stored catalog."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfscout import ConfigMismatchError
from shelfscout.operators.changes import apply_delta
from shelfscout.plans import maintenance
from shelfscout.plans.catalog import ALL_TABLES, POSTINGS_DELTA
from shelfscout.plans.documents import index_documents, search_documents
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.queries.inputs import ShopDataset
from shelfscout.sources.scratch import scratch_root
from shelfscout.sources.store import Draft, Store, publish_table
from tests.comparing import assert_rows, get_physical_plan, records, settings


@pytest.fixture(scope="module")
def tables(spark, shop):
    return ShopDataset(spark, shop.folder)


@pytest.fixture(scope="module")
def index(tables):
    return tables.build(ALL_TABLES, tables.config)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a runner that interrupts a job after it writes its files but before it publishes."""

    def fail_publish(draft):
        raise InterruptedError

    def run_interrupted(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Draft, "publish", fail_publish)
            job()

    return run_interrupted


def test_scratch_root_uses_session_checkpoint_dir(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_versions_stay_readable_and_are_never_overwritten(spark, store):
    for row_count in range(1, 7):
        publish_table(spark.range(row_count), store.root, "numbers")
        assert store.latest_version() == row_count
    assert store.snapshot(2).read("numbers").count() == 2
    first_draft = store.draft()
    conflicting_draft = store.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        conflicting_draft.publish()
    assert store.snapshot().read("numbers").count() == 6


@pytest.mark.parametrize("category", ["", "Dairy ", "Épicerie 50%/Off"])
def test_category_lookup_prunes_partitions(index, shop, category):
    actual_df = index.look_up("products", [category])
    assert_rows(actual_df, [p for p in shop.products if p["category"] == category])
    assert "PartitionFilters: [isnotnull(key_checksum" in get_physical_plan(actual_df)


def test_index_files_are_range_partitioned_by_lexeme(spark, tables, store, shop):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        index = maintenance.build(store, tables.products, tables.config, {"postings"})
    per_file = (
        index.table("postings").withColumn("file", F.input_file_name()).groupBy("file")
    )
    ranges = sorted(
        row[1:] for row in per_file.agg(F.min("lexeme"), F.max("lexeme")).collect()
    )
    assert len(ranges) > 1
    assert all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )
    actual_df = index.look_up("postings", ["milk"])
    assert "EqualTo(lexeme,milk)" in get_physical_plan(actual_df)
    assert_rows(
        actual_df, [entry for entry in shop.catalog.postings() if entry[0] == "milk"]
    )


def test_install_synonyms_is_atomic(tables, store, shop, stop_before_publishing):
    base_index = maintenance.build(
        store, tables.products, tables.config, {"products", "postings"}
    )
    synonym_lines_df = tables.read("synonym_lines")
    stop_before_publishing(
        lambda: maintenance.install_synonyms(store, synonym_lines_df)
    )
    with pytest.raises(ConfigMismatchError):
        StoredIndex(store.snapshot(), tables.synonym_config)

    rebuilt_index = maintenance.install_synonyms(store, synonym_lines_df)
    with pytest.raises(ConfigMismatchError):
        StoredIndex(store.snapshot(), tables.config)
    assert rebuilt_index.config == tables.synonym_config
    assert len(rebuilt_index.snapshot.properties["text_configs"]) == 2
    assert_rows(rebuilt_index.snapshot.read(maintenance.SYNONYM_RULES), shop.rules)
    assert_rows(base_index.table("postings"), shop.catalog.postings())


def test_incremental_updates_and_compaction_match_full_rebuild(
    spark, tables, store, shop, frame, tmp_path, stop_before_publishing
):
    final_products_df = frame("products", shop.changed_catalog.products)
    rebuilt = maintenance.build(
        Store(spark, tmp_path / "fresh"), final_products_df, tables.config
    )
    expected = {table: records(rebuilt.table(table)) for table in ALL_TABLES}

    def assert_matches_rebuild():
        current_index = StoredIndex(store.snapshot())
        for table, rows in expected.items():
            assert_rows(current_index.table(table), rows)
        milk_postings = [
            entry for entry in expected["postings"] if entry["lexeme"] == "milk"
        ]
        assert_rows(current_index.look_up("postings", ["milk"]), milk_postings)

    changes_df = tables.read("product_changes")
    maintenance.build(store, tables.products, tables.config, ALL_TABLES)
    maintenance.apply_changes(store, changes_df.filter("change_id % 3 = 0"), daily=True)
    maintenance.compact(store)
    maintenance.apply_changes(store, changes_df.filter("change_id % 3 = 1"))
    maintenance.apply_changes(store, changes_df, daily=True)
    stop_before_publishing(lambda: maintenance.compact(store))
    assert_matches_rebuild()
    assert maintenance.compact(store).pending_increments == 0
    assert_matches_rebuild()
    invalid_count = len(shop.distinct("product_changes", "change_id")) - len(
        shop.valid_changes
    )
    assert store.snapshot().read(maintenance.INVALID_CHANGES).count() == invalid_count


def test_merging_stale_changes_does_not_restore_deleted_products(tables, store, shop):
    changes_df = tables.read("product_changes")
    index = maintenance.merge_changes(
        store, tables.products, changes_df.filter("op = 'delete'")
    )
    index = maintenance.merge_changes(
        store, index.products, changes_df.filter("op != 'delete'")
    )
    assert_rows(index.products, shop.changed_catalog.products)


def test_sequential_deltas_update_stored_index_and_replica(tables, store, shop):
    replica_df = maintenance.build(
        store, tables.products, tables.config, {"postings"}
    ).table("postings")
    changes_df = tables.read("product_changes")
    for batch in (0, 1):
        maintenance.publish_delta(store, changes_df.filter(f"change_id % 2 = {batch}"))
    deltas_df = store.snapshot().read(POSTINGS_DELTA)
    for version in (2, 3):
        replica_df = apply_delta(
            replica_df, deltas_df.filter(f"version = {version}").drop("version")
        )
    assert_rows(replica_df, shop.changed_catalog.postings())
    assert_rows(
        StoredIndex(store.snapshot()).table("postings"), shop.changed_catalog.postings()
    )


def test_reclaim_deletes_only_superseded_data_from_current_run(spark, store):
    publish_table(spark.range(5), store.root, "numbers")
    external_dirs = [
        Path(store.root, "numbers", name) for name in ("part=v1-0123abcd", "notes")
    ]
    for directory in external_dirs:
        directory.mkdir()
    publish_table(spark.range(7), store.root, "numbers")
    assert not store.reclaim(keep_versions=2)
    assert store.reclaim()["numbers"] > 0
    assert not store.reclaim()
    assert all(directory.exists() for directory in external_dirs)
    assert store.superseded_folders() == [str(external_dirs[0])]
    assert store.snapshot().read("numbers").count() == 7


def test_index_and_search_plain_documents(tables, store, shop):
    snapshot = index_documents(store, tables.read("documents"), tables.config)
    hits_df = search_documents(
        snapshot, tables.read("probe_terms").withColumnRenamed("term", "q")
    )
    docs = {
        d["doc_id"]: shop.plain.document_of({"D": d["text"]})
        for d in shop.table("documents")
    }
    expected = []
    for term_id, term in shop.terms.items():
        query = shop.plain.parse(term)
        ranked = sorted(
            (-d.rank(query), id_) for id_, d in docs.items() if d.matches(query)
        )
        expected += [
            (term_id, pos, id_, -rank) for pos, (rank, id_) in enumerate(ranked[:20], 1)
        ]
    assert_rows(hits_df, expected)
