"""Index and search plain documents of any length with the catalog's matching and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.operators import indexing
from shelfscout.operators.index import Corpus
from shelfscout.operators.joins import fan_out_join
from shelfscout.operators.ranking import best_matches
from shelfscout.operators.requests import parse_batch
from shelfscout.parallel import run_in_parallel
from shelfscout.plans.catalog import register_config, write_with_dependants
from shelfscout.plans.stored_index import StoredIndex
from shelfscout.sources.scratch import materialize, measure
from shelfscout.sources.store import Snapshot, Store

DOCUMENT_IDS = "document_ids"


def index_documents(store: Store, documents: DataFrame, config: TextConfig) -> Snapshot:
    """Publish an inverted index of (doc_id, text) rows, weighting all text as a description."""
    texts = documents.selectExpr("doc_id AS id", "text")
    analyzed = indexing.search_documents(
        texts, config, keep=["id"], fields={"D": F.col("text")}
    )
    draft = store.draft()
    register_config(draft, config)
    run_in_parallel(
        store.spark,
        lambda: write_with_dependants(
            draft, "documents", analyzed, config, {"postings"}
        ),
        lambda: draft.write(DOCUMENT_IDS, texts.select("id")),
    )
    return draft.publish()


def search_documents(snapshot: Snapshot, queries: DataFrame) -> DataFrame:
    """Return the top hits for each query ``q`` as its other columns plus pos, doc_id and rank.

    Only postings for the query lexemes are grouped by document, so the rows that are joined
    and ranked stay small regardless of document length.
    """
    index = StoredIndex(snapshot)
    batch = parse_batch(queries, index.config)
    postings = index.entries("postings", batch.lexemes)
    candidates = indexing.documents_from_postings(postings)
    # Documents have no attributes to sort or filter on, so use constants and break ties by id.
    listings = snapshot.read(DOCUMENT_IDS).selectExpr(
        "id", "'' name", "'' category", "true in_stock"
    )
    documents = indexing.with_listings(candidates, listings, bool(batch.open_texts))
    hits = best_matches(
        Corpus(documents, materialize(postings.groupBy("lexeme").count())), batch
    )
    results = fan_out_join(hits.frame, measure(batch.requests), ["search_key"])
    return results.selectExpr(*queries.drop("q").columns, "pos", "id AS doc_id", "rank")
