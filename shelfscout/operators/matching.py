"""Find and count the documents that match a batch of searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions import query as Q
from shelfscout.operators.containment import (
    LARGE_COLUMNS,
    Prefilter,
    containment_join,
    containment_probes,
)
from shelfscout.operators.index import CatalogTables, Corpus
from shelfscout.operators.joins import (
    fan_out_join,
    run_in_passes,
    look_up,
    filter_candidate_pairs,
)
from shelfscout.operators.ordering import growing_slices
from shelfscout.operators.requests import (
    SearchBatch,
    category_scopes,
    with_phrase,
    with_scope,
)
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import MeasuredFrame, materialize, measure


def build_match_probes(
    corpus: Corpus, searches: DataFrame, ranked: bool = True
) -> MeasuredFrame:
    """Build the probes that :func:`find_matching_pairs` uses to match searches to documents.

    Probe size determines the number of document scans, so only the required data is included.
    """
    annotated = _with_query_metadata(searches)
    lexeme_sets = Q.candidate_sets("query")
    if ranked:
        annotated = annotated.withColumn("_terms", Q.scoring_terms("query"))
    return containment_probes(
        annotated, lexeme_sets, corpus.lexeme_counts, query=_residual_query()
    )


def find_matching_pairs(
    documents: DataFrame,
    probes: MeasuredFrame,
    ranked: bool,
    negation_scopes: Column | None = None,
    prefilter: Prefilter | None = None,
) -> DataFrame:
    """Return one row per search and matching document, with the columns of both and a ``rank``.

    The rank is 0 unless ``ranked`` is set. A negation-only search matches nearly everything, so
    ``negation_scopes`` restricts which documents it is joined to without a shared lexeme (by
    default, all in its scope). ``prefilter`` is a cheap condition applied to the pairs first.
    """
    pairs = containment_join(
        documents,
        probes,
        open_scopes=(
            category_scopes("category") if negation_scopes is None else negation_scopes
        ),
        screen=prefilter,
        condition=F.col("_plain") | Q.matches("query"),
        **({"_located": Q.locate_terms("_terms")} if ranked else {}),
    )
    rank = Q.cover_rank(F.col("_located")) if ranked else F.lit(0).cast("float")
    temp_columns = ("query", "_plain", "_terms", "_located", *LARGE_COLUMNS)
    return pairs.withColumn("rank", rank).drop(*temp_columns)


def match_batch(corpus: Corpus, batch: SearchBatch, ranked: bool = False) -> DataFrame:
    """Return the :func:`find_matching_pairs` results for each request in the batch."""
    probes, requests = run_in_parallel(
        batch.requests.sparkSession,
        lambda: build_match_probes(corpus, batch.searches),
        lambda: measure(batch.requests.drop("q", "scope")),
    )
    return fan_out_join(
        find_matching_pairs(corpus.documents, probes, ranked), requests, ["search_key"]
    )


def match_terms(
    index: CatalogTables, terms: DataFrame, ranked: bool = False
) -> DataFrame:
    """Return (term_id, id) for each product matching a saved term, plus ``rank`` if ``ranked``."""
    corpus, batch = index.prepare(terms.selectExpr("term_id", "term AS q"))
    matches = match_batch(corpus, batch, ranked).select("term_id", "id", "rank")
    return matches if ranked else matches.drop("rank")


def count_matches_by_category(corpus: Corpus, batch: SearchBatch) -> DataFrame:
    """Return (search_key, category, matches, in_stock_matches) for categories with matches.

    A negation-only search is counted by subtracting non-matching documents from the category
    totals, so it costs no more than a search for the excluded words.
    """
    is_negated = F.col("_open")
    searches = _with_query_metadata(batch.searches).withColumn(
        "_open", Q.has_negation_only_group("query")
    )
    sets = F.when(is_negated, Q.exclusion_sets("query")).otherwise(
        Q.required_sets("query")
    )

    def compute_count_deltas(
        documents: DataFrame, probe_chunk: MeasuredFrame
    ) -> DataFrame:
        affects_count = F.col("_plain") | (Q.matches("query") != is_negated)
        return (
            containment_join(documents, probe_chunk, condition=affects_count)
            .groupBy("search_key", "category", "in_stock")
            .agg(F.expr("sum(if(_open, -1, 1)) AS n"))
        )

    probes = containment_probes(
        searches, sets, corpus.lexeme_counts, query=_residual_query()
    )
    counts = run_in_passes(
        corpus.documents, probes, compute_count_deltas, stored=corpus.stored
    )
    if batch.open_texts:
        totals = corpus.documents.groupBy("category", "in_stock").agg(
            F.count("*").alias("n")
        )
        totals = totals.withColumn("scope", F.explode(category_scopes("category")))
        negated_searches = measure(
            searches.filter(is_negated).select("search_key", "scope")
        )
        counts = counts.unionByName(
            fan_out_join(totals, negated_searches, ["scope"]).drop("scope")
        )
    return (
        counts.groupBy("search_key", "category")
        .agg(
            F.expr("sum(n) AS matches"),
            F.expr("sum(if(in_stock, n, 0)) AS in_stock_matches"),
        )
        .filter("matches > 0")
    )


def count_total_matches(corpus: Corpus, batch: SearchBatch) -> DataFrame:
    """Return (search_key, matches) for each search with at least one match."""
    return (
        count_matches_by_category(corpus, batch)
        .groupBy("search_key")
        .agg(F.sum("matches").alias("matches"))
    )


def with_match_count(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Add ``matches``, the number of matching products in each request's ``scope``."""
    corpus, batch = index.prepare(requests)
    totals = count_total_matches(corpus, batch)
    return (
        look_up(batch.requests, totals, ["search_key"])
        .fillna({"matches": 0})
        .drop("search_key")
    )


def with_has_match(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Add ``matched``: whether any product in the request's ``scope`` matches.

    The catalogue is scanned in progressively larger slices, skipping searches that have already
    matched. A broad search therefore checks only a small fraction of the products a count would.
    """
    corpus, batch = index.prepare(requests)
    probes = build_match_probes(corpus, batch.searches, ranked=False)
    num_negation_pairs = (
        batch.open_texts and batch.open_texts * corpus.documents.count()
    )

    def find_matched_keys(documents: DataFrame, chunk: MeasuredFrame) -> DataFrame:
        return (
            find_matching_pairs(documents, chunk, ranked=False)
            .select("search_key")
            .distinct()
        )

    num_pairs = probes.totals["pairs"] + num_negation_pairs
    first_slice, *later_slices = growing_slices(
        corpus.documents, "id", num_pairs, corpus.stored
    )
    matched = run_in_passes(first_slice, probes, find_matched_keys)
    for documents in later_slices:
        matched = materialize(matched)
        unmatched = measure(probes.frame.join(matched, "search_key", "left_anti"))
        matched = matched.union(
            run_in_passes(documents, unmatched, find_matched_keys, stored=True)
        )
    flagged = look_up(
        batch.requests, matched.withColumn("matched", F.lit(True)), ["search_key"]
    )
    return flagged.fillna({"matched": False}).drop("search_key")


def compute_category_facets(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Count each request's matches per category, ignoring the request's filter and limit."""
    corpus, batch = index.prepare(requests.select("request_id", "q"))
    counts, request_keys = run_in_parallel(
        requests.sparkSession,
        lambda: count_matches_by_category(corpus, batch),
        lambda: measure(batch.requests.select("request_id", "search_key")),
    )
    facets = fan_out_join(counts, request_keys, ["search_key"])
    return facets.select("request_id", "category", "matches", "in_stock_matches")


def find_phrase_occurrences(index: CatalogTables, terms: DataFrame) -> DataFrame:
    """Return each term's exact-phrase start positions per product, flagging matches in the name."""
    phrases = with_phrase(
        terms.selectExpr("term_id AS search_key", "term AS q"), index.config
    )
    probes = containment_probes(
        with_scope(phrases).withColumn("words", F.array_distinct("phrase.lexeme")),
        F.expr("if(size(words) > 0, array(words), NULL)"),
        index.corpus.lexeme_counts,
    )
    candidates = containment_join(
        index.corpus.documents, probes, starts=Q.phrase_starts("phrase")
    )
    # The name is the first field, so checking the last word of the first occurrence is enough.
    last_word = "element_at(phrase, -1)"
    in_name = (
        Q.weight_at(f"{last_word}.lexeme", f"starts[0] + {last_word}.shift") == "A"
    )
    return filter_candidate_pairs(candidates, F.size("starts") > 0).select(
        F.col("search_key").alias("term_id"), "id", "starts", in_name.alias("in_name")
    )


def _with_query_metadata(searches: DataFrame) -> DataFrame:
    return searches.withColumns(
        {"words": Q.all_lexemes("query"), "_plain": Q.is_plain("query")}
    )


def _residual_query() -> Column:
    """Return the query, or null if containing one of its lexeme sets is enough to match."""
    return F.when(~F.col("_plain"), F.col("query"))
