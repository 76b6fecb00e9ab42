"""A common interface to the search tables, whether persisted or derived on demand."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shelfscout.config import TextConfig
from shelfscout.operators import indexing
from shelfscout.operators.containment import with_lookup_lists
from shelfscout.operators.requests import SearchBatch, parse_batch
from shelfscout.operators.statistics import trigram_statistics
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import (
    MeasuredFrame,
    materialize,
    measure,
    write_scratch,
)


@dataclass(frozen=True)
class Corpus:
    """Search documents with a unique ``id``, and the document frequency of each lexeme.

    The frequencies are only used to prefer rare lexemes when matching, so stale values are safe.
    Documents that are not ``stored`` are recomputed on every read.
    """

    documents: DataFrame
    lexeme_counts: DataFrame
    stored: bool = False

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        """Materialize the documents with their join lookup arrays and compute exact lexeme counts."""
        documents = write_scratch(with_lookup_lists(documents))
        return cls(
            documents, materialize(indexing.lexeme_counts(documents)), stored=True
        )


class CatalogTables:
    """Lazily derives the search tables from a product table and caches them.

    :class:`shelfscout.plans.stored_index.StoredIndex` serves the same tables from a store.
    """

    def __init__(self, products: DataFrame, config: TextConfig | None = None):
        self.products = products
        self.config = config or TextConfig()

    @cached_property
    def corpus(self) -> Corpus:
        """The search documents of all products."""
        return Corpus.of(indexing.search_documents(self.products, self.config))

    @cached_property
    def names(self) -> DataFrame:
        """The name table: product counts by name and category."""
        return measure(indexing.name_counts(self.products)).spread("name")

    @cached_property
    def trigram_counts(self) -> DataFrame:
        """The number of names containing each trigram."""
        return materialize(trigram_statistics(self.names).select("trigram", "names"))

    @property
    def suggestion_lists(self) -> DataFrame | None:
        """The precomputed autocomplete lists, or ``None`` if they are missing or stale."""
        return None

    def prepare(self, requests: DataFrame) -> tuple[Corpus, SearchBatch]:
        """Return a corpus with every document the requests could match, and the parsed batch."""
        corpus, batch = run_in_parallel(
            requests.sparkSession,
            lambda: self.corpus,
            lambda: parse_batch(requests, self.config),
        )
        return corpus, batch

    def expect_batches(self) -> None:
        """Hint that many batches will follow, so the data needed by broad ones is worth caching."""

    def within(self, batch: SearchBatch) -> CatalogTables:
        """Return tables containing at least the products in the batch's scopes."""
        return self

    def products_for(self, rows: MeasuredFrame) -> DataFrame:
        """Return a superset of the products in ``rows``, which must come from ``layouts.measure_ids``."""
        return self.products

    def names_with_trigrams(self, trigrams: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the name rows with a ``trigrams`` array, and the number of names per trigram.

        Both are complete for at least the given trigrams.
        """
        return indexing.with_trigrams(self.names), self.trigram_counts

    def expect_typos(self) -> None:
        """Precompute the tables that :meth:`names_with_trigrams` needs while other work runs."""
        _ = self.trigram_counts

    def folded_names(self, trigrams: DataFrame | None = None) -> DataFrame:
        """Return (name, folded) for at least the distinct names with a given ``trigram`` in ``folded``."""
        return indexing.build_name_dictionary(self.names).select("name", "folded")
