"""Fuzzy search: match queries to product names by trigram word similarity.

Queries are compared against the name table rather than individual products, so a name shared by a
third of the catalogue costs no more than any other. Requests need the columns ``q``, ``scope`` and
``max_hits``; results are returned per distinct search, keyed by :func:`fuzzy_search_key`.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.trigrams import padded_words, trigram_set, word_similarity
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.joins import (
    fan_out_join,
    run_in_passes,
    sort_keys_by_frequency,
    filter_candidate_pairs,
)
from shelfscout.operators.ordering import growing_slices, top_k
from shelfscout.operators.overlap import (
    in_prefix,
    measure_probes,
    overlap_upper_bound,
    overlap_join,
    build_overlap_probes,
    raise_min_overlap,
    with_signature,
)
from shelfscout.operators.requests import digest, in_scope, category_scopes, with_scope
from shelfscout.sources.scratch import (
    MeasuredFrame,
    materialize,
    measure,
    write_scratch,
)

MIN_SIMILARITY = Fraction(2, 5)
# Approximate matching finds every name at or above this similarity, and most of those below it.
HIGH_CONFIDENCE_SIMILARITY = Fraction(3, 5)


def fuzzy_search_key(approximate: bool = False) -> Column:
    """Return the ``search_key`` shared by requests with the same words in ``q`` and same ``scope``.

    Approximate results also depend on the limit, so in that mode the key includes ``max_hits``.
    """
    return digest(
        padded_words(F.col("q")).alias("text"), "scope", *["max_hits"] * approximate
    )


def similar_names(
    index: CatalogTables,
    requests: DataFrame,
    summarize: Callable[[DataFrame], DataFrame] = lambda df: df,
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return every name table row similar to a search, with the similarity as ``rank``.

    The output grows with both the searches and the names. ``summarize`` reduces each search's rows
    before they are materialized. If a search has a row (search_key, bar_rank, bar_name) in
    ``cutoffs``, only names that sort at or before that cutoff are returned.
    """
    candidates, probes = _prepare_names_and_probes(index, requests)
    score, probes = (
        (_score_pairs, probes)
        if cutoffs is None
        else (_score_with_cutoff, _prune_probes_by_cutoff(probes, cutoffs))
    )
    return run_in_passes(
        candidates, probes, lambda names, batch: summarize(score(names, batch))
    )


def find_top_similar_names(
    index: CatalogTables, requests: DataFrame, deepest: int, approximate: bool = False
) -> DataFrame:
    """Return enough top :func:`similar_names` to reach each search's limit, numbered by ``pos``.

    Large batches scan the names in slices of increasing size. The hits so far set a cutoff for each
    search, which prunes later slices without affecting the result. If ``approximate``, a search
    that reaches its limit using rare trigrams skips the common ones, which produce most candidates
    but few hits. This decision depends only on the search and the catalogue.
    """

    def select_top(matches: DataFrame) -> DataFrame:
        return top_k(
            matches, ["search_key"], [F.desc("rank"), "name"], deepest, F.col("depth")
        )

    def merge_slice(
        top_names: DataFrame, names: DataFrame, probes: MeasuredFrame
    ) -> DataFrame:
        top_names = write_scratch(top_names)
        matches = run_in_passes(
            names,
            _prune_probes_by_cutoff(probes, _compute_cutoffs(top_names)),
            _score_with_cutoff,
            stored=True,
        )
        return select_top(top_names.drop("pos").union(matches))

    def search_slices(probes: MeasuredFrame, stored: bool = False) -> DataFrame:
        first_slice, *remaining_slices = growing_slices(
            candidates, "name", probes.totals["pairs"], stored
        )
        top_names = run_in_passes(
            first_slice,
            probes,
            lambda names, batch: select_top(_score_pairs(names, batch)),
        )
        for names in remaining_slices:
            top_names = merge_slice(top_names, names, probes)
        return top_names

    candidates, probes = _prepare_names_and_probes(index, requests, approximate)
    if not approximate:
        return search_slices(probes)
    candidates, is_rare = write_scratch(candidates), in_prefix(
        HIGH_CONFIDENCE_SIMILARITY
    )
    top_names = write_scratch(
        search_slices(measure_probes(probes.frame.filter(is_rare)), stored=True)
    )
    fallback_probes = probes.frame.filter(~is_rare).join(
        _compute_cutoffs(top_names), "search_key", "left_anti"
    )
    return select_top(
        top_names.union(
            search_slices(measure_probes(fallback_probes), stored=True)
        ).drop("pos")
    )


def find_similar_products(
    index: CatalogTables, requests: DataFrame, deepest: int, approximate: bool = False
) -> DataFrame:
    """Return the top fuzzy hits for each search as (search_key, pos, id, rank, source).

    Hits are ordered by similarity, name and id. Every name has at least one product, so the top
    names are selected first, and only products that could fall within the limit are fetched.
    """
    names = measure(
        find_top_similar_names(index, requests, deepest, approximate)
        .groupBy("search_key", "scope", "depth", "name", "rank")
        .agg(F.expr("depth - min(pos) + 1 AS places_left"))
    )
    products = index.products.select(
        "id", "name", F.explode(category_scopes("category")).alias("scope")
    )
    # A shuffle join would send all products with the same name to one task before filtering them.
    if names.fits_broadcast:
        products = products.join(names.join_side, ["name", "scope"], "left_semi")
    top_products = top_k(products, ["name", "scope"], ["id"], deepest)
    candidates = fan_out_join(top_products, names, ["name", "scope"]).filter(
        "pos <= places_left"
    )
    order = [F.desc("rank"), "name", "id"]
    top_hits = top_k(
        candidates.drop("pos"), ["search_key"], order, deepest, F.col("depth")
    )
    return top_hits.selectExpr("search_key", "pos", "id", "rank", "'fuzzy' AS source")


def fuzzy_match_terms(index: CatalogTables, terms: DataFrame) -> DataFrame:
    """Return (term_id, name, similarity) for distinct product names similar to a saved search term."""
    requests = with_scope(terms.selectExpr("term_id", "term AS q", "0 AS max_hits"))
    names = (
        similar_names(index, requests).select("search_key", "name", "rank").distinct()
    )
    term_keys = measure(
        requests.select("term_id", fuzzy_search_key().alias("search_key"))
    )
    matches = fan_out_join(names, term_keys, ["search_key"])
    return matches.selectExpr("term_id", "name", "rank AS similarity")


def _prepare_names_and_probes(
    index: CatalogTables, requests: DataFrame, approximate: bool = False
) -> tuple[DataFrame, MeasuredFrame]:
    text = padded_words(F.col("q")).alias("text")
    searches = (
        requests.groupBy(
            fuzzy_search_key(approximate).alias("search_key"), text, "scope"
        )
        .agg(F.max("max_hits").alias("depth"))
        .withColumn("ordered", trigram_set(F.col("text")))
    )
    trigrams = requests.select(
        F.explode(trigram_set(padded_words(F.col("q")))).alias("trigram")
    )
    names, trigram_counts = index.names_with_trigrams(trigrams.distinct())
    ordered = sort_keys_by_frequency(
        searches, ["search_key"], "ordered", trigram_counts
    )
    names = with_signature(names).withColumn("padded", padded_words(F.col("name")))
    return names.drop("trigrams"), build_overlap_probes(
        ordered, "ordered", MIN_SIMILARITY
    )


def _score_pairs(
    names: DataFrame,
    probes: MeasuredFrame,
    before: Column | None = None,
    after: Column | None = None,
) -> DataFrame:
    """Return similar in-scope pairs, applying optional filters ``before`` and ``after`` scoring."""
    pairs = overlap_join(
        names, probes, in_scope() if before is None else in_scope() & before
    )
    scored = pairs.withColumn(
        "similarity", word_similarity(F.col("text"), F.col("padded"))
    )
    is_similar = F.col("similarity") >= float(MIN_SIMILARITY)
    return filter_candidate_pairs(
        scored.selectExpr("*", "float(similarity) AS rank"),
        is_similar if after is None else is_similar & after,
    ).select("search_key", "scope", "depth", "name", "products", "rank")


def _prune_probes_by_cutoff(probes: MeasuredFrame, cutoffs: DataFrame) -> MeasuredFrame:
    """Keep only the probes that can still find a name meeting their search's cutoff."""
    # Similarity is at most the shared trigram count divided by the query's trigram count.
    with_cutoffs = probes.frame.join(cutoffs, "search_key", "left").withColumns(
        {"to_tie": _min_shared_trigrams(">="), "to_beat": _min_shared_trigrams(">")}
    )
    return raise_min_overlap(with_cutoffs, F.col("to_tie"))


def _score_with_cutoff(names: DataFrame, probes: MeasuredFrame) -> DataFrame:
    """Return the similar pairs that meet the cutoff added by :func:`_prune_probes_by_cutoff`."""
    wins_ties = F.expr("bar_name IS NULL OR name <= bar_name")
    may_meet_cutoff = (overlap_upper_bound() >= F.col("to_beat")) | wins_ties
    meets_cutoff = F.expr("rank > bar_rank") | (
        wins_ties & F.expr("rank >= nvl(bar_rank, 0)")
    )
    return _score_pairs(names, probes, may_meet_cutoff, meets_cutoff)


def _compute_cutoffs(top_names: DataFrame) -> DataFrame:
    """Return a rank and name at which each search's cumulative product count has reached its limit.

    Positions are grouped into buckets that grow by 10%, so even large limits need few buckets.
    """
    buckets = top_names.groupBy(
        "search_key", "depth", F.expr("floor(log(1.1, pos)) AS step")
    ).agg(
        F.sum("products").alias("products"),
        F.max_by("rank", "pos").alias("bar_rank"),
        F.max_by("name", "pos").alias("bar_name"),
    )
    running_total = F.sum("products").over(
        Window.partitionBy("search_key").orderBy("step")
    )
    return (
        buckets.withColumn("so_far", running_total)
        .filter("so_far >= depth AND so_far - products < depth")
        .select("search_key", "bar_rank", "bar_name")
    )


def _min_shared_trigrams(comparison: str) -> Column:
    """Return the minimum trigram overlap needed to satisfy ``rank <comparison> bar_rank``."""
    rounded_overlap = "int(round(double(bar_rank) * set_size))"
    return F.expr(
        f"{rounded_overlap} + int(NOT float({rounded_overlap} / set_size) {comparison} bar_rank)"
    )
