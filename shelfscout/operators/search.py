"""Run batch search over a table of requests.

All functions take normalized requests (``q``, ``max_hits`` and optionally ``category``) and return
one row per request and hit: the request's other columns, ``pos``, ``id``, ``rank`` and the selected
product ``columns``. Hits are retrieved and enriched once per distinct search, then joined back to
the requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.query import scoring_terms
from shelfscout.functions.text import is_blank, null_to_empty
from shelfscout.operators.excerpts import (
    ExcerptOptions,
    with_description_words,
    with_excerpt,
)
from shelfscout.operators.fuzzy import fuzzy_search_key, find_similar_products
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.joins import fan_out_join
from shelfscout.operators.matching import with_has_match
from shelfscout.operators.ordering import collect_ordered
from shelfscout.operators.ranking import best_matches
from shelfscout.operators.requests import SearchBatch, digest, deduplicate_requests
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.layouts import measure_ids
from shelfscout.sources.scratch import MeasuredFrame, measure, write_scratch
from shelfscout.sources.tables import spread

HIT_COLUMNS = (
    "name",
    "brand",
    "category",
    "subcategory",
    "price_cents",
    "unit",
    "in_stock",
)
RESPONSE_LIMIT = 24
_EMPTY_RESPONSE = '{"count":0,"hits":[]}'


def search(
    index: CatalogTables,
    requests: DataFrame,
    columns: Sequence[str] = HIT_COLUMNS,
    excerpt: ExcerptOptions | None = None,
    fallback: bool = True,
    ranked: bool = True,
) -> DataFrame:
    """Return the top full-text hits for each request, with ``source`` 'fts'.

    With ``fallback``, requests with no hits fall back to fuzzy matching on product names, with
    ``source`` 'fuzzy'. With ``excerpt``, hits also get a ``snippet`` and ``shown``, the number of
    query lexemes in the snippet. Fuzzy hits use the product name as their snippet.
    """
    spark = requests.sparkSession
    corpus, batch = index.prepare(requests.filter("max_hits > 0"))
    fuzzy_setup_tasks = [index.expect_typos] if fallback else []
    fts_hits, *_ = run_in_parallel(
        spark, lambda: best_matches(corpus, batch, ranked), *fuzzy_setup_tasks
    )
    matched_keys = fts_hits.frame.filter("pos = 1").selectExpr(
        "search_key", "search_key AS _answered"
    )
    needs_fallback = fallback and fts_hits.totals["answered"] < batch.texts.rows

    def build_enriched_hits() -> DataFrame:
        hits = fts_hits.frame
        scoped_index = index.within(batch)
        if needs_fallback:
            unmatched = batch.texts.frame.join(matched_keys, "search_key", "left_anti")
            hits = hits.union(
                find_similar_products(scoped_index, unmatched, batch.deepest)
            )
        if excerpt:
            return _with_snippets(scoped_index, hits, columns, batch, excerpt)
        return _with_products(scoped_index, hits, columns)

    def resolve_search_keys() -> MeasuredFrame:
        if not needs_fallback:
            return measure(batch.requests)
        flagged = batch.requests.join(matched_keys, "search_key", "left")
        return measure(
            flagged.withColumn(
                "search_key", F.coalesce("_answered", fuzzy_search_key())
            )
        )

    return _join_hits_to_requests(
        *run_in_parallel(spark, build_enriched_hits, resolve_search_keys)
    )


def with_fallback_key(
    index: CatalogTables,
    requests: DataFrame,
    match_fn: Callable[[CatalogTables, DataFrame], DataFrame] = with_has_match,
) -> DataFrame:
    """Add the full-text match columns from ``match_fn`` and the fuzzy ``search_key``."""
    annotated, _ = run_in_parallel(
        requests.sparkSession, lambda: match_fn(index, requests), index.expect_typos
    )
    return annotated.withColumn("search_key", fuzzy_search_key())


def find_fallback_hits(
    index: CatalogTables,
    requests: DataFrame,
    columns: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Return only the fuzzy hits for requests with no full-text match."""
    annotated = with_fallback_key(index, requests.filter("max_hits > 0"))
    keyed = annotated.withColumn("search_key", fuzzy_search_key(approximate))
    unmatched = measure(
        keyed.filter("NOT matched").drop("matched"), deepest=F.max("max_hits")
    )
    hits = find_similar_products(
        index, unmatched.frame, unmatched.totals["deepest"] or 0, approximate
    )
    return _join_hits_to_requests(_with_products(index, hits, columns), unmatched)


def build_responses(
    index: CatalogTables, log: DataFrame, limit: int = RESPONSE_LIMIT
) -> DataFrame:
    """Build the search endpoint's response to every request in a raw log, including blank ones.

    Returns (request_id, hit_count, ids, response). The response is JSON with ``count`` and ``hits``.
    """
    requests = (
        deduplicate_requests(log.select("request_id", "q", "category"))
        .withColumn("category", null_to_empty("category"))
        .withColumn("text_key", digest("q", "category"))
    )
    queries = requests.filter(~is_blank(F.col("q"))).drop("request_id").distinct()
    hits = search(
        index, queries.withColumn("max_hits", F.lit(limit)), excerpt=ExcerptOptions()
    )
    hit = F.struct("id", *HIT_COLUMNS, "rank", "snippet")
    hit_lists = hits.groupBy("text_key").agg(collect_ordered(hit).alias("hits"))
    body = F.to_json(
        F.struct(F.size("hits").alias("count"), "hits"), {"ignoreNullFields": "false"}
    )
    responses = write_scratch(
        hit_lists.select("text_key", "hits.id", body.alias("response"))
    )
    # Force a sort-merge join: the responses are too large to broadcast, whatever their file size.
    return requests.join(responses.hint("merge"), "text_key", "left").select(
        "request_id",
        F.expr("nvl(array_size(id), 0) AS hit_count"),
        F.expr("nvl(id, array()) AS ids"),
        F.coalesce("response", F.lit(_EMPTY_RESPONSE)).alias("response"),
    )


def _with_products(
    index: CatalogTables, hits: DataFrame, columns: Sequence[str]
) -> DataFrame:
    if not columns:
        return hits
    measured_hits = measure_ids(hits)
    return (
        index.products_for(measured_hits)
        .select("id", *columns)
        .join(measured_hits.join_side, "id")
    )


def _with_snippets(
    index: CatalogTables,
    hits: DataFrame,
    columns: Sequence[str],
    batch: SearchBatch,
    options: ExcerptOptions,
) -> DataFrame:
    query_lexemes = batch.searches.select(
        "search_key", scoring_terms("query")["lexeme"].alias("_wanted")
    )
    measured_hits = measure_ids(hits.join(query_lexemes, "search_key", "left"))
    products = index.products_for(measured_hits)
    if measured_hits.fits_broadcast:
        hit_products = spread(
            products.join(measured_hits.join_side, "id", "left_semi"),
            measured_hits.size,
            "id",
        )
        tokenized = with_description_words(hit_products, index.config).join(
            measured_hits.join_side, "id"
        )
    else:
        # Tokenizing makes a description many times larger, so shuffle before tokenizing.
        tokenized = with_description_words(
            products.join(measured_hits.join_side, "id"), index.config
        )
    return with_excerpt(tokenized, "_wanted", options, index.config).selectExpr(
        *hits.columns, *columns, "if(source = 'fts', snippet, name) AS snippet", "shown"
    )


def _join_hits_to_requests(hits: DataFrame, requests: MeasuredFrame) -> DataFrame:
    request_hits = fan_out_join(hits, requests, ["search_key"], write_scratch).filter(
        "pos <= max_hits"
    )
    return request_hits.drop("search_key", "scope", "_answered")
