"""Build, incrementally update, compact and reindex a stored catalog."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.operators import changes as editing
from shelfscout.operators import indexing
from shelfscout.operators.synonyms import parse_rules, synonym_config
from shelfscout.parallel import run_in_parallel
from shelfscout.plans import catalog
from shelfscout.plans.catalog import (
    PENDING_EDITS,
    POSTINGS_DELTA,
    COMPACTED_EDITS,
    increments_of,
)
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.sources.layouts import (
    ID_BUCKET,
    id_bucket_filter,
    repartition_by_id_bucket,
    measure_ids,
    with_id_bucket,
)
from shelfscout.sources.scratch import MeasuredFrame, materialize, measure
from shelfscout.sources.store import Draft, Snapshot, Store

INVALID_CHANGES = "invalid_changes"
SYNONYM_RULES = "synonym_rules"

_VERSION = ("id", "changed_at", "change_id")
_UTC_DAY = "string(date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400))))"


def build(
    store: Store,
    products: DataFrame,
    config: TextConfig | None = None,
    tables: Collection[str] = catalog.DEFAULT_TABLES,
) -> StoredIndex:
    """Build and publish the selected tables from ``products``, replacing any existing catalog."""
    draft = store.draft()
    catalog.write_catalog(draft, products, config or TextConfig(), tables)
    return StoredIndex(draft.publish())


def install_synonyms(store: Store, lines: DataFrame) -> StoredIndex:
    """Rebuild the full-text index with the rules from a synonym file (line_no, line).

    Each line's parse status is also stored. Readers continue to use the old index and its
    configuration until the new index is published.
    """
    index = compact(store)
    draft = store.draft()
    rules = draft.write(SYNONYM_RULES, parse_rules(lines, index.config))
    config = synonym_config(rules, index.config)
    catalog.register_config(draft, config)
    word_tables = index.stored_tables & catalog.WORD_TABLES
    catalog.write_with_dependants(
        draft, "products", index.products, config, word_tables
    )
    return StoredIndex(draft.publish())


def merge_changes(
    store: Store,
    products: DataFrame,
    changes: DataFrame,
    config: TextConfig | None = None,
    tables: Collection[str] = ("products",),
) -> StoredIndex:
    """Merge ``changes`` into ``products`` and publish the catalog as a full rewrite.

    Use this for batches that affect much of the table, and :func:`apply_changes` for small ones.
    Both ignore edits that are not newer than the product's last recorded edit.
    """
    draft = store.draft()
    edits = _filter_new_edits(
        editing.get_latest_edits(editing.valid_edits(changes)), draft.base
    ).frame
    merged = editing.apply_edits(products, edits)
    run_in_parallel(
        store.spark,
        lambda: catalog.write_catalog(draft, merged, config or TextConfig(), tables),
        lambda: draft.write(INVALID_CHANGES, editing.invalid_changes(changes)),
    )
    record_latest_edits(draft, edits)
    return StoredIndex(draft.publish())


def apply_changes(store: Store, changes: DataFrame, daily: bool = False) -> StoredIndex:
    """Publish a batch of changes as a single increment, or one per UTC day if ``daily`` is set."""
    draft = store.draft()
    add_increment(draft, changes, daily)
    return StoredIndex(draft.publish())


def add_increment(
    draft: Draft, changes: DataFrame, daily: bool = False
) -> MeasuredFrame:
    """Append the changes as increments to the stored tables and quarantine invalid changes.

    Only edited products are analyzed and written, and only their id buckets are read. Edits that
    are not newer than the product's last recorded edit are ignored, so late-arriving and duplicate
    changes are safe. Returns the applied edits.
    """
    index = StoredIndex(draft.base)
    increment = F.expr(_UTC_DAY) if daily else F.lit("batch")
    edits = editing.valid_edits(changes).withColumn("increment", increment)
    new_edits = _filter_new_edits(
        editing.get_latest_edits(edits, "increment"), draft.base
    )
    edits = new_edits.spread("increment" if daily else "id")
    run_in_parallel(
        draft.store.spark,
        lambda: _add_word_increments(draft, index, edits),
        lambda: _add_name_increments(draft, index, new_edits),
        lambda: draft.append(PENDING_EDITS, _sort_by_bucket(edits), ["increment"]),
        lambda: _quarantine(draft, editing.invalid_changes(changes)),
    )
    return new_edits


def compact_if_needed(
    store: Store,
    max_increments: int,
    max_share: float,
    keep_versions: int | None = None,
) -> None:
    """Compact the catalog or merge its increments once ``max_increments`` are pending.

    Full compaction runs only when the increments reach ``max_share`` of the base size in bytes,
    so the amortized cost scales with the edits rather than the catalog. Otherwise only increments
    are merged. With ``keep_versions``, this run's copies used only by older versions are deleted.
    """
    snapshot = store.snapshot()
    index = StoredIndex(snapshot)
    if index.pending_increments < max_increments:
        return
    increments = [
        name for name in map(increments_of, catalog.TABLES) if name in snapshot
    ]
    pending_bytes, base_bytes = (
        sum(map(snapshot.size, names)) for names in (increments, index.stored_tables)
    )
    if pending_bytes >= max_share * base_bytes:
        compact(store)
    else:
        draft = store.draft()
        for table in increments:
            draft.merge_parts(table, max(max_increments // 2, 1))
        draft.publish()
    if keep_versions is not None:
        store.reclaim(keep_versions=keep_versions)


def compact(store: Store) -> StoredIndex:
    """Merge all increments into a new version of the tables.

    The trigram indexes are rebuilt from the merged names, which is cheaper than shuffling entries.
    """
    draft = store.draft()
    index = StoredIndex(draft.base)
    if not index.pending_increments:
        return index

    def rewrite_table(table: str) -> None:
        catalog.write_table(draft, table, index.table(table))

    def rewrite_name_tables() -> None:
        catalog.write_with_dependants(
            draft, "names", index.table("names"), index.config, name_tables
        )

    name_tables = index.stored_tables & (
        catalog.NAME_TABLES | catalog.SUGGESTION_TABLES
    )
    run_in_parallel(
        store.spark,
        *(partial(rewrite_table, table) for table in index.stored_tables - name_tables),
        *([rewrite_name_tables] if name_tables else []),
        lambda: record_latest_edits(draft),
    )
    draft.forget(*map(increments_of, catalog.TABLES), POSTINGS_DELTA)
    return StoredIndex(draft.publish())


def record_latest_edits(draft: Draft, *edits: DataFrame) -> None:
    """Record each product's latest edit version across ``edits`` and previously recorded edits.

    This prevents a late-arriving change from overwriting a newer one or restoring a deleted
    product after the tables are rewritten.
    """
    if versions := [
        *_read_edit_versions(draft.base, F.lit(True)),
        *(df.select(*_VERSION) for df in edits),
    ]:
        latest_versions = materialize(
            editing.get_latest_edits(reduce(DataFrame.union, versions))
        )
        draft.write(COMPACTED_EDITS, repartition_by_id_bucket(latest_versions))


def publish_delta(store: Store, changes: DataFrame) -> DataFrame:
    """Publish the changes as an increment and return the added, removed or updated postings.

    Changes are visible to readers immediately. Deltas accumulate in a table, tagged by ``version``,
    until the next compaction. To sync an index replica, apply them in order with
    :func:`shelfscout.operators.changes.apply_delta`.
    """
    draft = store.draft()
    applied_edits = add_increment(draft, changes).join_side
    old_postings, new_postings = (
        StoredIndex(snapshot).table("postings").join(applied_edits, "id", "left_semi")
        for snapshot in (draft.base, draft)
    )
    delta = editing.postings_delta(old_postings, new_postings).withColumn(
        "version", F.lit(draft.version)
    )
    stored_delta = draft.append(POSTINGS_DELTA, delta)
    draft.publish()
    return stored_delta.drop("version")


def _read_edit_versions(snapshot: Snapshot, bucket_filter: Column) -> list[DataFrame]:
    """Read the versions of pending and compacted edits in the selected id buckets."""
    edit_tables = [
        table for table in (PENDING_EDITS, COMPACTED_EDITS) if table in snapshot
    ]
    return [
        snapshot.read(table).filter(bucket_filter).select(*_VERSION)
        for table in edit_tables
    ]


def _filter_new_edits(edits: DataFrame, snapshot: Snapshot) -> MeasuredFrame:
    incoming = measure_ids(edits)
    if not (versions := _read_edit_versions(snapshot, id_bucket_filter(incoming))):
        return incoming
    matched = reduce(DataFrame.union, versions).join(
        incoming.join_side, "id", "left_semi"
    )
    existing = matched.selectExpr(
        "id AS known_id", "(changed_at, change_id) AS known_version"
    )
    is_stale = F.expr("id = known_id AND (changed_at, change_id) <= known_version")
    return measure_ids(incoming.frame.join(existing, is_stale, "left_anti"))


def _sort_by_bucket(edits: DataFrame) -> DataFrame:
    return with_id_bucket(edits).sortWithinPartitions("increment", ID_BUCKET)


def _quarantine(draft: Draft, invalid_changes: DataFrame) -> None:
    """Append changes not yet quarantined. Ids increase over time, so older files are skipped."""
    if INVALID_CHANGES in draft:
        min_id, max_id = invalid_changes.agg(
            F.min("change_id"), F.max("change_id")
        ).first()
        existing = draft.read(INVALID_CHANGES).filter(
            F.col("change_id").between(min_id, max_id)
        )
        invalid_changes = invalid_changes.join(existing, "change_id", "left_anti")
    draft.append(INVALID_CHANGES, invalid_changes)


def _add_word_increments(draft: Draft, index: StoredIndex, edits: DataFrame) -> None:
    version_columns = ("change_id", "increment")
    keep_columns = (*indexing.LISTING_COLUMNS, *version_columns)
    documents = indexing.search_documents(
        edits.filter("NOT deleted"), index.config, keep_columns
    )
    if "documents" in draft:
        documents = draft.append(increments_of("documents"), documents, ["increment"])
    if "postings" in draft:
        postings = indexing.postings(documents, keep=("id", *version_columns))
        sorted_postings = postings.sortWithinPartitions("increment", "lexeme")
        draft.append(increments_of("postings"), sorted_postings, ["increment"])


def _add_name_increments(
    draft: Draft, index: StoredIndex, edits: MeasuredFrame
) -> None:
    """Append signed count deltas to the name table and add new names to the trigram indexes."""
    if "names" not in draft:
        return
    columns = ["name", "category", "in_stock"]
    old_products = index.products_for(edits).join(edits.join_side, "id", "left_semi")
    removed = old_products.selectExpr(*columns, "-1 AS sign")
    added = (
        editing.get_latest_edits(edits.frame)
        .filter("NOT deleted")
        .selectExpr(*columns, "1 AS sign")
    )
    count_deltas = (
        removed.union(added)
        .groupBy("name", "category")
        .agg(
            F.expr("sum(sign) products"),
            F.expr("sum(if(in_stock, sign, 0)) in_stock_products"),
        )
        .filter("products != 0 OR in_stock_products != 0")
    )
    changed_names = measure(draft.append(increments_of("names"), count_deltas))
    new_names = changed_names.frame
    for table in ("names", increments_of("names")):
        if table in draft.base:
            existing = draft.base.read(table).join(
                changed_names.join_side, "name", "left_semi"
            )
            new_names = new_names.join(existing, "name", "left_anti")
    new_names = materialize(new_names)

    def append_trigrams(table: str) -> None:
        entries = catalog.derive(table, new_names, index.config)
        draft.append(increments_of(table), entries.sortWithinPartitions("trigram"))

    indexes = index.stored_tables & {"name_trigrams", "folded_trigrams"}
    run_in_parallel(
        draft.store.spark, *(partial(append_trigrams, table) for table in indexes)
    )
