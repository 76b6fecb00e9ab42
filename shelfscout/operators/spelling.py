"""Query spelling correction and brand clustering using trigram Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.analysis import normalize_token
from shelfscout.functions.text import (
    WORD,
    find_all,
    strip_accents,
    fold_case_and_accents,
    tokens,
)
from shelfscout.functions.trigrams import jaccard, padded_words, trigram_set
from shelfscout.operators.components import find_component_roots
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.indexing import build_vocabulary
from shelfscout.operators.joins import (
    run_in_passes,
    look_up,
    sort_keys_by_frequency,
    filter_candidate_pairs,
)
from shelfscout.operators.matching import with_has_match, with_match_count
from shelfscout.operators.ordering import first_per_group, collect_ordered
from shelfscout.operators.overlap import (
    overlap_join,
    build_overlap_probes,
    with_signature,
)
from shelfscout.operators.requests import (
    digest,
    deduplicate_requests,
    normalize_requests,
)
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import MeasuredFrame, materialize, measure

MIN_CORRECTION_SIMILARITY = Fraction(2, 5)
MIN_BRAND_SIMILARITY = Fraction(7, 10)


def suggest_word_corrections(index: CatalogTables, log: DataFrame) -> DataFrame:
    """Return (word, requests, correction, similarity) for each out-of-vocabulary query word.

    The correction is the most similar word in any product name, if it meets the similarity
    threshold. Ties go to the word that appears in more products' names.
    """
    unknown_words, candidates = run_in_parallel(
        log.sparkSession,
        lambda: _find_unknown_words(index, log),
        lambda: _extract_name_words(index),
    )
    threshold = MIN_CORRECTION_SIMILARITY
    word_trigrams = unknown_words.select("word", _trigrams("word").alias("typed"))
    word_trigrams = sort_keys_by_frequency(
        word_trigrams, ["word"], "typed", _count_trigrams(candidates)
    )
    probes = build_overlap_probes(
        word_trigrams.withColumn("ordered", F.col("typed")), "ordered", threshold
    )
    order = [F.desc("similarity"), F.desc("products"), "correction"]

    def find_best_corrections(
        words: DataFrame, probe_batch: MeasuredFrame
    ) -> DataFrame:
        similar = _similarity_join(words, probe_batch, "typed", threshold)
        return first_per_group(
            similar.select("word", "correction", "similarity", "products"),
            ["word"],
            order,
        )

    corrections = run_in_passes(
        with_signature(candidates), probes, find_best_corrections, by="word"
    )
    return unknown_words.join(corrections, "word", "left").select(
        "word", "requests", "correction", "similarity"
    )


def correct_failed_requests(index: CatalogTables, log: DataFrame) -> DataFrame:
    """Return (request_id, suggestion, matches) for zero-result requests that match once corrected.

    The suggestion is the case- and accent-folded query with its syntax preserved and its unknown
    words replaced using :func:`suggest_word_corrections`. ``matches`` is the number of products
    it matches in the request's category.
    """
    unmatched = materialize(
        with_has_match(index, normalize_requests(log)).filter("NOT matched")
    )
    segments = F.posexplode(
        find_all(fold_case_and_accents(F.col("q")), rf"{WORD}|[^\p{{L}}\p{{N}}]++")
    )
    query_segments = (
        unmatched.select("q").distinct().select("q", segments.alias("pos", "word"))
    )
    rewritten = F.array_join(collect_ordered(F.coalesce("correction", "word")), "")
    suggestions = (
        look_up(query_segments, suggest_word_corrections(index, unmatched), ["word"])
        .groupBy("q")
        .agg(rewritten.alias("suggestion"), F.count("correction").alias("corrected"))
        .filter("corrected > 0")
    )
    corrected_requests = look_up(unmatched, suggestions, ["q"], "inner").selectExpr(
        "request_id", "suggestion AS q", "scope AS category"
    )
    matched = with_match_count(index, corrected_requests).filter("matches > 0")
    return matched.selectExpr("request_id", "q AS suggestion", "matches")


def cluster_brands(products: DataFrame) -> DataFrame:
    """Cluster similar brand spellings into connected components.

    Spellings with identical trigram sets are merged into one node before pairs are generated. The
    canonical spelling is the one with the most products.
    Returns (brand, canonical, products, spellings).
    """
    brands = materialize(
        products.filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(F.count("*").alias("products"))
        .withColumn(
            "trigrams",
            F.sort_array(trigram_set(padded_words(strip_accents(F.col("brand"))))),
        )
        .withColumn(
            "node",
            digest("trigrams", F.expr("if(size(trigrams) = 0, brand, NULL) own")),
        )
    )
    roots = find_component_roots(
        _find_similar_node_pairs(brands.select("node", "trigrams").distinct())
    )
    clustered_brands = materialize(
        brands.join(roots, "node", "left").selectExpr(
            "brand", "products", "nvl(root, node) AS root"
        )
    )
    clusters = clustered_brands.groupBy("root").agg(
        F.expr("min(struct(-products, brand)).brand AS canonical"),
        F.expr("count(*) AS spellings"),
    )
    return look_up(clustered_brands, clusters, ["root"]).select(
        "brand", "canonical", "products", "spellings"
    )


def _find_unknown_words(index: CatalogTables, log: DataFrame) -> DataFrame:
    query_words = (
        deduplicate_requests(log.select("request_id", "q"))
        .select(_explode_alphabetic_words("q").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("requests"))
        .filter(~F.col("word").isin(*index.config.stop_words))
        .withColumn("lexeme", normalize_token(F.col("word"), index.config))
    )
    vocabulary = materialize(
        build_vocabulary(index.products, index.config).select("lexeme")
    )
    return materialize(query_words.join(vocabulary, "lexeme", "left_anti"))


def _extract_name_words(index: CatalogTables) -> DataFrame:
    words = measure(
        index.names.select(
            _explode_alphabetic_words("name").alias("correction"), "products"
        )
        .groupBy("correction")
        .agg(F.sum("products").alias("products"))
        .filter(~F.col("correction").isin(*index.config.stop_words))
        .withColumn("trigrams", _trigrams("correction"))
    )
    return words.spread("correction")


def _find_similar_node_pairs(nodes: DataFrame) -> DataFrame:
    """Find similar node pairs. A shared trigram order allows prefix filtering on both sides."""
    threshold = MIN_BRAND_SIMILARITY
    ordered = measure(
        sort_keys_by_frequency(nodes, ["node"], "trigrams", _count_trigrams(nodes))
    )
    right_nodes = ordered.frame.selectExpr(
        "node AS other", "trigrams AS theirs", "trigrams AS ordered", "_counts"
    )
    left_nodes = ordered.spread("node")
    probes = build_overlap_probes(right_nodes, "ordered", threshold)
    similar = _similarity_join(
        left_nodes, probes, "theirs", threshold, both_ordered=True
    )
    return similar.filter("node < other").select("node", "other")


def _similarity_join(
    df: DataFrame,
    probes: MeasuredFrame,
    probe_column: str,
    threshold: Fraction,
    both_ordered: bool = False,
) -> DataFrame:
    """Join on a Jaccard ``similarity`` >= ``threshold`` between ``trigrams`` and ``probe_column``."""
    size_filter = (
        F.size(probe_column) * threshold.denominator
        >= F.size("trigrams") * threshold.numerator
    )
    pairs = overlap_join(df, probes, size_filter, threshold if both_ordered else None)
    scored = pairs.withColumn(
        "similarity", jaccard(F.col("trigrams"), F.col(probe_column))
    )
    return filter_candidate_pairs(scored, F.col("similarity") >= float(threshold))


def _count_trigrams(df: DataFrame) -> DataFrame:
    return materialize(df.select(F.explode("trigrams").alias("t")).groupBy("t").count())


def _explode_alphabetic_words(text_column: str) -> Column:
    distinct_tokens = F.array_distinct(tokens(F.col(text_column))["token"])
    return F.explode(F.filter(distinct_tokens, lambda token: token.rlike(r"^\p{L}+$")))


def _trigrams(word_column: str) -> Column:
    return trigram_set(padded_words(F.col(word_column)))
