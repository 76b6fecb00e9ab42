"""Read the current state of a stored catalog, merging uncompacted edits on read."""

from __future__ import annotations

import copy
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.config import ConfigMismatchError, TextConfig
from shelfscout.operators import indexing
from shelfscout.operators.changes import apply_edits, get_latest_edits
from shelfscout.operators.containment import with_lookup_lists
from shelfscout.operators.index import CatalogTables, Corpus
from shelfscout.operators.requests import SearchBatch, parse_batch
from shelfscout.plans.catalog import (
    ALL_TABLES,
    PENDING_EDITS,
    TABLES,
    derive,
    increments_of,
    read_config,
)
from shelfscout.sources.layouts import (
    KEY_FOLDER,
    LAYOUT_COLUMNS,
    id_bucket_filter,
    measure_ids,
)
from shelfscout.sources.scratch import (
    MeasuredFrame,
    materialize,
    measure,
    write_scratch,
)
from shelfscout.sources.store import Snapshot
from shelfscout.sources.tables import spread

# A batch is broad if its lexemes match more than this fraction of all postings.
BROAD_QUERY_RATIO = 1 / 3


class StoredIndex(CatalogTables):
    """A searchable snapshot of a stored catalog.

    Batches of any size are served by joining their lexemes and trigrams to the inverted indexes.
    Only the matching entries are grouped by product or name.

    ``config`` defaults to the configuration the index was built with. Any other configuration
    raises ``ConfigMismatchError``, since it would silently miss matches.
    """

    def __init__(self, snapshot: Snapshot, config: TextConfig | None = None):
        self.snapshot = snapshot
        config_id = snapshot.properties.get("text_config")
        if config_id is None:
            raise FileNotFoundError(f"{snapshot.store.root} holds no catalogue")
        self.config = config or read_config(snapshot.store, config_id)
        if self.config.identity != config_id:
            config_name = snapshot.properties["text_configs"][config_id]
            raise ConfigMismatchError(
                f"The index at {snapshot.store.root} was built under '{config_name}'"
                f" ({config_id}), not under '{self.config.name}' ({self.config.identity})"
            )
        self._categories: MeasuredFrame | None = None
        self._expects_batches = False

    @property
    def stored_tables(self) -> frozenset[str]:
        """The names of the catalog tables stored in this snapshot."""
        return ALL_TABLES.intersection(self.snapshot.tables)

    @property
    def pending_increments(self) -> int:
        """The number of edit batches awaiting compaction."""
        return (
            len(self.snapshot.folders(PENDING_EDITS))
            if PENDING_EDITS in self.snapshot
            else 0
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows, deriving them if the table is stale or not stored."""
        rows = self._current(name)
        return write_scratch(rows) if self._is_derived(name) else rows

    def look_up(self, name: str, keys: Collection[str]) -> DataFrame:
        """Return current rows for the given categories, lexemes or trigrams using a pruned scan."""
        layout = TABLES[name].layout
        base = self.snapshot.read(name).filter(layout.selects(keys))
        return self._with_increments(name, base).filter(F.col(layout.key).isin(*keys))

    def entries(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the current inverted index entries for a DataFrame of distinct keys."""
        layout = TABLES[name].layout
        lookup_keys, range_filter = layout.summarize(keys)
        current = self._with_increments(name, self.snapshot.read(name)).filter(
            range_filter
        )
        return current.join(lookup_keys.join_side, layout.key, "left_semi")

    @cached_property
    def products(self) -> DataFrame:
        current = self._with_increments("products", self._stored_products())
        return spread(current, self.snapshot.size("products"), "id")

    @cached_property
    def corpus(self) -> Corpus:
        counts = self.table("lexeme_statistics").select("lexeme", "products")
        return Corpus(self.table("documents"), counts)

    @cached_property
    def names(self) -> DataFrame:
        if "names" not in self.snapshot:
            return super().names
        names = spread(self.table("names"), self.snapshot.size("names"), "name")
        return materialize(names) if self.pending_increments else names

    @property
    def suggestion_lists(self) -> DataFrame | None:
        return (
            self.table("suggestion_lists")
            if self._is_kept("suggestion_lists")
            else None
        )

    def prepare(self, requests: DataFrame) -> tuple[Corpus, SearchBatch]:
        if "postings" not in self.snapshot:
            return super().prepare(requests)
        batch = parse_batch(requests, self.config)
        postings = self.entries("postings", batch.lexemes)
        counts = measure(
            postings.groupBy("lexeme").count(), entries=F.expr("nvl(sum(count), 0)")
        )
        if self._expects_batches and not batch.is_scoped:
            if (
                counts.totals["entries"]
                > BROAD_QUERY_RATIO * self.snapshot.read("postings").count()
            ):
                return Corpus(self._regrouped, counts.frame, stored=True), batch
        scoped_index = self.within(batch)
        candidates = indexing.documents_from_postings(postings)
        # A negation-only query also matches products that contain none of its terms.
        if batch.open_texts:
            products = scoped_index.products
        else:
            measured = measure_ids(candidates)
            candidates = measured.frame
            products = scoped_index.products_for(measured)
        listings = products.select(*indexing.LISTING_COLUMNS)
        documents = indexing.with_listings(candidates, listings, bool(batch.open_texts))
        return Corpus(documents, counts.frame), batch

    def expect_batches(self) -> None:
        self._expects_batches = True

    def within(self, batch: SearchBatch) -> StoredIndex:
        if not batch.is_scoped:
            return self
        categories = batch.texts.frame.selectExpr("scope AS category")
        partition_keys = (
            TABLES["products"].layout.with_folder(categories).select(KEY_FOLDER)
        )
        scoped_index = copy.copy(self)
        vars(scoped_index).pop("products", None)
        scoped_index._categories = measure(partition_keys.distinct())
        return scoped_index

    def products_for(self, rows: MeasuredFrame) -> DataFrame:
        bucket_filter = id_bucket_filter(rows)
        base = self._stored_products().filter(bucket_filter).drop(*LAYOUT_COLUMNS)
        if not self.pending_increments:
            return base
        edits = self.snapshot.read(PENDING_EDITS).filter(bucket_filter)
        filtered_inputs = (
            df.join(rows.join_side, "id", "left_semi") for df in (base, edits)
        )
        return apply_edits(*filtered_inputs)

    def names_with_trigrams(self, trigrams: DataFrame) -> tuple[DataFrame, DataFrame]:
        if "name_trigrams" not in self.snapshot:
            return super().names_with_trigrams(trigrams)
        entries = self.entries("name_trigrams", trigrams)
        candidates = self.names.join(
            entries.select("name").distinct().hint("merge"), "name"
        )
        return indexing.with_trigrams(candidates), materialize(
            entries.groupBy("trigram").count()
        )

    def expect_typos(self) -> None:
        if "name_trigrams" not in self.snapshot:
            super().expect_typos()

    def folded_names(self, trigrams: DataFrame | None = None) -> DataFrame:
        if trigrams is None or "folded_trigrams" not in self.snapshot:
            return super().folded_names()
        return (
            self.entries("folded_trigrams", trigrams)
            .select("name", "folded")
            .distinct()
        )

    @cached_property
    def _regrouped(self) -> DataFrame:
        """Search documents reconstructed from the entire postings table."""
        documents = indexing.documents_from_postings(self.table("postings"))
        listings = self.products.select(*indexing.LISTING_COLUMNS)
        return write_scratch(
            with_lookup_lists(indexing.with_listings(documents, listings, True))
        )

    def _stored_products(self) -> DataFrame:
        """Read the base products, restricted to the scoped category partitions if set.

        Spark only applies dynamic partition pruning if the side supplying the keys has a filter.
        """
        products = self.snapshot.read("products")
        if self._categories is None:
            return products
        partition_keys = self._categories.join_side.filter(F.col(KEY_FOLDER) >= 0)
        return products.join(partition_keys, KEY_FOLDER, "left_semi")

    def _current(self, name: str) -> DataFrame:
        if self._is_derived(name):
            return derive(name, self._current(TABLES[name].source), self.config)
        return self._with_increments(name, self.snapshot.read(name))

    def _is_derived(self, name: str) -> bool:
        return bool(TABLES[name].source) and not self._is_kept(name)

    def _is_kept(self, name: str) -> bool:
        return (
            increments_of(name) if self.pending_increments else name
        ) in self.snapshot

    @cached_property
    def _latest(self) -> MeasuredFrame:
        edits = self.snapshot.read(PENDING_EDITS).select(
            "id", "changed_at", "change_id"
        )
        return measure(get_latest_edits(edits).drop("changed_at"))

    @cached_property
    def _unused_names(self) -> MeasuredFrame:
        """Names that no longer belong to any product after the pending edits."""
        changed_names = (
            self.snapshot.read(increments_of("names")).select("name").distinct()
        )
        return measure(changed_names.join(self.names, "name", "left_anti"))

    def _with_increments(self, name: str, base: DataFrame) -> DataFrame:
        base = base.drop(*LAYOUT_COLUMNS)
        if not self.pending_increments:
            return base
        increments = self.snapshot.read(increments_of(name))
        if name == "names":
            totals = indexing.sum_name_counts(
                base.unionByName(increments), "name", "category"
            )
            return totals.filter("products > 0")
        if TABLES[name].source == "names":
            active = base.unionByName(increments).join(
                self._unused_names.join_side, "name", "left_anti"
            )
            return active.select(*base.columns)
        if name == "products":
            increments = increments.filter("NOT deleted")
        unchanged = base.join(self._latest.join_side, "id", "left_anti")
        upserts = increments.join(
            self._latest.join_side, ["id", "change_id"], "left_semi"
        )
        return unchanged.select(*base.columns).unionByName(
            upserts.select(*base.columns)
        )
