"""Recall diagnostics, query relaxation and match count estimation."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions import query as Q
from shelfscout.functions.analysis import analyze
from shelfscout.operators.containment import containment_join, containment_probes
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.indexing import search_documents
from shelfscout.operators.joins import run_in_passes, look_up, sort_keys_by_frequency
from shelfscout.operators.matching import count_total_matches
from shelfscout.operators.requests import digest, with_scope
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import MeasuredFrame, materialize

# With this many matches in a sample, the estimate has a standard error of at most 7%.
MIN_SAMPLED_MATCHES = 200
SAMPLE_GROWTH = 8


def compute_tag_recall(products: DataFrame, config: TextConfig) -> DataFrame:
    """Count the tagged products a tag search finds and misses: (tag, tagged, findable, hidden)."""
    documents = search_documents(
        products.filter("size(tags) > 0"), config, keep=["tags"]
    )
    matches_tag = (F.size("wanted") > 0) & Q.contains_all_lexemes("wanted")
    return (
        documents.withColumn("lexeme_list", Q.lexeme_list())
        .selectExpr(
            "lexeme_list", "explode(array_distinct(array_compact(tags))) AS tag"
        )
        .withColumn("wanted", analyze(F.col("tag"), config)["lexeme"])
        .groupBy("tag")
        .agg(F.count("*").alias("tagged"), F.count_if(matches_tag).alias("findable"))
        .withColumn("hidden", F.expr("tagged - findable"))
    )


def relax_requests(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Return (request_id, kept, dropped, matches) for requests where no product has every lexeme.

    Lexemes are dropped, rarest first, until a product in the request's scope contains the rest.
    Shorter queries consist of common words and are the most expensive, so they are only evaluated
    for requests whose longer queries had no matches.
    """
    lexemes = F.sort_array(
        F.array_distinct(analyze(F.col("q"), index.config)["lexeme"])
    )
    queries = with_scope(requests).select("request_id", "scope", lexemes.alias("words"))
    corpus, queries = run_in_parallel(
        requests.sparkSession,
        lambda: index.corpus,
        lambda: materialize(queries.withColumn("asked_key", digest("words", "scope"))),
    )
    distinct = queries.drop("request_id").distinct()
    ordered = materialize(
        sort_keys_by_frequency(distinct, ["asked_key"], "words", corpus.lexeme_counts)
    )
    candidates = (
        ordered.selectExpr("*", "posexplode(_counts) AS (drops, rarest)")
        .filter("rarest > 0")
        .selectExpr(
            "asked_key",
            "drops",
            "scope",
            "slice(words, drops + 1, size(words)) AS kept",
        )
        .withColumn("search_key", digest("kept", "scope"))
    )

    def count_matches(documents: DataFrame, probe_chunk: MeasuredFrame) -> DataFrame:
        return containment_join(documents, probe_chunk).groupBy("search_key").count()

    def find_minimal_relaxations(pass_candidates: DataFrame) -> DataFrame:
        searches = pass_candidates.selectExpr(
            "search_key", "scope", "kept AS words"
        ).distinct()
        probes = containment_probes(searches, F.array("words"), corpus.lexeme_counts)
        counts = run_in_passes(
            corpus.documents, probes, count_matches, stored=corpus.stored
        )
        return materialize(
            look_up(pass_candidates, counts, ["search_key"], "inner")
            .groupBy("asked_key")
            .agg(
                F.expr("min(drops) AS drops"), F.expr("min_by(count, drops) AS matches")
            )
        )

    pass_results = []
    for pass_filter in ("drops = 0", "drops = 1", "drops > 1"):
        pass_results.append(find_minimal_relaxations(candidates.filter(pass_filter)))
        candidates = candidates.join(
            pass_results[-1].select("asked_key"), "asked_key", "left_anti"
        )
    minimal_relaxations = reduce(DataFrame.union, pass_results)
    relaxed = (
        ordered.join(minimal_relaxations, "asked_key", "left")
        .withColumn("drops", F.expr("nvl(drops, size(words))"))
        .filter("drops > 0")
        .selectExpr(
            "asked_key",
            "sort_array(slice(words, drops + 1, size(words))) AS kept",
            "slice(words, 1, drops) AS dropped",
            "nvl(matches, 0) AS matches",
        )
    )
    relaxed_requests = look_up(queries, relaxed, ["asked_key"], "inner")
    return relaxed_requests.select("request_id", "kept", "dropped", "matches")


def with_match_estimate(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Add ``estimate``, the approximate number of matching products in each request's scope.

    Matches are counted in progressively larger hash samples of the catalogue, and each search stops
    at the first sample with enough matches. Broad, expensive searches therefore check few products,
    while narrow ones scan the full catalogue and get an exact count. The first sample is the
    smallest that could contain enough matches.
    """
    corpus, batch = index.prepare(requests)
    num_documents = corpus.documents.count()
    stride, estimates = 1, []
    while num_documents >= MIN_SAMPLED_MATCHES * stride * SAMPLE_GROWTH:
        stride *= SAMPLE_GROWTH
    while stride > 1:
        sample = corpus.documents.filter(f"pmod(xxhash64(id), {stride}) = 0")
        counts = count_total_matches(
            replace(corpus, documents=sample, stored=False), batch
        )
        resolved = materialize(counts.filter(f"matches >= {MIN_SAMPLED_MATCHES}"))
        estimates.append(
            resolved.withColumn(
                "matches", F.expr(f"least(matches * {stride}, {num_documents})")
            )
        )
        batch = replace(
            batch, searches=batch.searches.join(resolved, "search_key", "left_anti")
        )
        stride //= SAMPLE_GROWTH
    totals = reduce(
        DataFrame.unionByName, estimates, count_total_matches(corpus, batch)
    )
    estimated = look_up(batch.requests, totals, ["search_key"]).drop("search_key")
    return estimated.fillna({"matches": 0}).withColumnRenamed("matches", "estimate")
