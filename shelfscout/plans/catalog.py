"""The stored catalog: the product table with its indexes and statistics."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfscout.config import TextConfig
from shelfscout.operators import indexing, statistics
from shelfscout.operators.suggest import precomputed_suggestions
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.files import Location
from shelfscout.sources.layouts import (
    FolderPerKey,
    SortedByKey,
    SortedSegments,
    repartition_into_segments,
)
from shelfscout.sources.scratch import measure, write_scratch
from shelfscout.sources.store import Draft, Store


@dataclass(frozen=True)
class TableSpec:
    """The source table, transformation and file layout of a catalog table."""

    source: str | None = None
    derive: Callable[..., DataFrame] | None = None
    layout: FolderPerKey | SortedByKey | None = None


TABLES = {
    "products": TableSpec(layout=FolderPerKey("category")),
    "column_statistics": TableSpec("products", statistics.column_statistics),
    "documents": TableSpec("products", indexing.search_documents),
    "postings": TableSpec("documents", indexing.postings, SortedByKey("lexeme", "id")),
    "lexeme_statistics": TableSpec("documents", statistics.lexeme_statistics),
    "names": TableSpec("products", indexing.name_counts),
    "name_trigrams": TableSpec(
        "names", indexing.name_trigrams, SortedSegments("trigram", "name")
    ),
    "folded_trigrams": TableSpec(
        "names", indexing.folded_trigrams, SortedSegments("trigram", "name")
    ),
    "trigram_statistics": TableSpec("names", statistics.trigram_statistics),
    "suggestion_lists": TableSpec("names", precomputed_suggestions),
}
ALL_TABLES = frozenset(TABLES)
WORD_TABLES = frozenset({"documents", "postings", "lexeme_statistics"})
NAME_TABLES = frozenset(
    {"names", "name_trigrams", "folded_trigrams", "trigram_statistics"}
)
SEARCH_TABLES = frozenset({"products", "postings", "names", "name_trigrams"})
SUGGESTION_TABLES = frozenset({"names", "folded_trigrams", "suggestion_lists"})
# Tables that a load stores by default. The two excluded tables are optional caches.
DEFAULT_TABLES = ALL_TABLES - {"documents", "suggestion_lists"}

# Edits awaiting compaction, and the versions of edits already compacted.
PENDING_EDITS = "products_increments"
COMPACTED_EDITS = "settled_edits"
# Inverted index changes from each batch of pending edits, used to sync downstream replicas.
POSTINGS_DELTA = "postings_delta"


def increments_of(table: str) -> str:
    """Return the name of the table that stores the increments for ``table``."""
    return f"{table}_increments"


def derive(table: str, source_df: DataFrame, config: TextConfig) -> DataFrame:
    """Compute a table from the rows of its source table."""
    args = (source_df, config) if table == "documents" else (source_df,)
    return TABLES[table].derive(*args)


def write_catalog(
    draft: Draft, products: DataFrame, config: TextConfig, tables: Collection[str]
) -> None:
    """Overwrite the catalog with ``products``, storing only the selected ``tables``.

    Tables that are not stored are derived on demand at read time.
    """
    unknown_tables = set(tables) - ALL_TABLES
    if unknown_tables:
        raise ValueError(f"Unknown catalogue tables: {sorted(unknown_tables)}")
    draft.forget(*TABLES, *map(increments_of, TABLES), COMPACTED_EDITS, POSTINGS_DELTA)
    register_config(draft, config)
    write_with_dependants(draft, "products", products, config, tables)


def register_config(draft: Draft, config: TextConfig) -> None:
    """Register ``config`` as the active full-text index configuration, retaining earlier ones."""
    file = _config_file(draft.store, config.identity)
    if not file.exists():
        file.create_text(json.dumps(config.to_dict()))
    draft.properties.setdefault("text_configs", {})[config.identity] = config.name
    draft.properties["text_config"] = config.identity


def read_config(store: Store, config_id: str) -> TextConfig:
    """Load a configuration saved by :func:`register_config`."""
    file = _config_file(store, config_id).require("the text configuration")
    return TextConfig.from_dict(json.loads(file.read_text()))


def write_with_dependants(
    draft: Draft,
    table: str,
    rows: DataFrame,
    config: TextConfig,
    target_tables: Collection[str],
) -> None:
    """Write ``table`` and its downstream tables in parallel, limited to ``target_tables``."""
    required = {name for table_name in target_tables for name in _lineage(table_name)}
    dependants = [
        name for name in TABLES if TABLES[name].source == table and name in required
    ]
    if dependants and table != "products":
        rows = (
            repartition_into_segments(measure(rows), "name")
            if table == "names"
            else write_scratch(rows)
        )

    def write_dependant(name: str) -> None:
        write_with_dependants(
            draft, name, derive(name, rows, config), config, target_tables
        )

    tasks = [partial(write_dependant, name) for name in dependants]
    if table in target_tables:
        tasks.append(partial(write_table, draft, table, rows))
    run_in_parallel(rows.sparkSession, *tasks)


def write_table(draft: Draft, table: str, rows: DataFrame) -> None:
    """Write a single table using its configured file layout."""
    layout = TABLES[table].layout
    if layout:
        draft.write(table, layout.arrange(rows), layout.folders)
    else:
        draft.write(table, rows)


def _config_file(store: Store, config_id: str) -> Location:
    return Location(store.spark, f"{store.root}/_configs/{config_id}.json")


def _lineage(table: str | None) -> list[str]:
    return [table, *_lineage(TABLES[table].source)] if table else []
