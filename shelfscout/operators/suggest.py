"""Autocomplete: suggest product names that contain the input text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions import patterns
from shelfscout.functions.text import (
    ALPHANUMERIC_RUN,
    find_all,
    fold_case_and_accents,
    is_blank,
)
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.indexing import build_name_dictionary
from shelfscout.operators.joins import fan_out_join, run_in_passes, look_up, probe_join
from shelfscout.operators.ordering import growing_slices, collect_ordered, top_k
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import MeasuredFrame, materialize, measure

DEFAULT_SUGGESTIONS = 8
# Each prefix is joined to names on one n-gram of one of these sizes. Long n-grams are highly
# selective, so few of the candidates that need checking are false positives.
GRAM_SIZES = (1, 2, 3, 5, 8)
MAX_PRECOMPUTED_LENGTH = 4


def suggest(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Return one row per request (``prefix``, ``max_hits``) and suggested name.

    Adds ``pos``, ``name`` and ``tier``. Tier 0 matches at the start of the name, tier 1 after a
    space and tier 2 anywhere else. Shorter names rank first within a tier. Matching ignores case
    and accents, and wildcards are interpreted, not escaped.
    """
    normalized = measure(_with_normalized_prefix(requests).filter("typed IS NOT NULL"))
    suggestions = fan_out_join(
        _find_top_suggestions(index, normalized.frame), normalized, ["typed"]
    )
    return suggestions.filter("pos <= max_hits").select(
        *requests.columns, "pos", "name", "tier"
    )


def with_suggestions(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Add ``names``, the possibly empty list of each request's suggestions."""
    normalized = _with_normalized_prefix(requests)
    suggestions = (
        _find_top_suggestions(index, normalized)
        .groupBy("typed")
        .agg(collect_ordered("name").alias("names"))
    )
    names_expr = "coalesce(slice(names, 1, max_hits), array()) AS names"
    return look_up(normalized, suggestions, ["typed"]).selectExpr(
        *requests.columns, names_expr
    )


def precomputed_suggestions(
    names: DataFrame, longest: int = MAX_PRECOMPUTED_LENGTH
) -> DataFrame:
    """Return (typed, names, candidates) for every word prefix of up to ``longest`` characters."""
    measured_names = _measure_names(build_name_dictionary(names))
    word = F.explode_outer(find_all(F.col("folded"), ALPHANUMERIC_RUN)).alias("word")
    words = measured_names.spread("name").select(word).dropna().distinct()
    prefixes = words.selectExpr(
        f"explode(transform(sequence(1, {longest}), n -> left(word, n))) key"
    )
    queries = prefixes.distinct().selectExpr(
        "key", "key AS typed", f"{DEFAULT_SUGGESTIONS} AS depth"
    )
    probes = measure(queries.withColumn("pattern", patterns.literal_pattern("typed")))
    gram_sizes = range(1, longest + 1)

    def count_candidates(df: DataFrame, probe_batch: MeasuredFrame) -> DataFrame:
        return (
            _holders(df, probe_batch, gram_sizes)
            .groupBy("typed")
            .agg(F.count("*").alias("candidates"))
        )

    counts = run_in_passes(
        measured_names.spread("name"), probes, count_candidates, by="typed"
    )
    top_matches = _find_top_matches_by_slice(
        measured_names, probes, gram_sizes, DEFAULT_SUGGESTIONS
    )
    return (
        top_matches.groupBy("typed")
        .agg(collect_ordered("name").alias("names"))
        .join(counts, "typed")
    )


def _with_normalized_prefix(requests: DataFrame) -> DataFrame:
    """Default the limit and add ``typed``, the folded prefix (null if blank or the limit is 0)."""
    limit = F.greatest(F.coalesce("max_hits", F.lit(DEFAULT_SUGGESTIONS)), F.lit(0))
    normalized_prefix = F.when(
        ~is_blank(F.col("prefix")) & (limit > 0), fold_case_and_accents(F.col("prefix"))
    )
    return requests.withColumns({"max_hits": limit, "typed": normalized_prefix})


def _find_top_suggestions(index: CatalogTables, requests: DataFrame) -> DataFrame:
    """Use each prefix's precomputed suggestions if there are enough, else search by n-gram.

    Prefixes that contain a trigram are only checked against candidates from the trigram index.
    """
    queries = (
        requests.filter("typed IS NOT NULL")
        .groupBy("typed")
        .agg(F.max("max_hits").alias("depth"))
    )
    precomputed_names = F.lit(None).cast("array<string>")
    if (suggestion_lists := index.suggestion_lists) is not None:
        queries = queries.join(suggestion_lists, "typed", "left")
        precomputed_names = F.expr(
            "if(size(names) >= least(depth, candidates), names, NULL)"
        )
    key_columns = {
        "key": patterns.anchor_ngram("pattern", GRAM_SIZES),
        "trigram": F.regexp_extract("pattern.literal", r"[\p{L}\p{N}]{3}", 0),
    }
    uses_index, needs_scan = (
        F.expr(f"listed IS NULL AND trigram {op} ''") for op in ("!=", "=")
    )
    pattern = patterns.infix_pattern("typed").alias("pattern")
    probes = measure(
        queries.select(
            "typed", "depth", precomputed_names.alias("listed"), pattern
        ).withColumns(key_columns),
        deepest=F.max("depth"),
        indexed_sizes=F.collect_set(F.when(uses_index, F.length("key"))),
        short_sizes=F.collect_set(F.when(needs_scan, F.length("key"))),
    )
    max_limit = probes.totals["deepest"] or 0

    def find_matches(
        names: DataFrame, condition: Column, gram_sizes: list[int]
    ) -> DataFrame:
        filtered_probes = MeasuredFrame(
            probes.frame.filter(condition).drop("listed"), probes.rows, probes.size, {}
        )
        return _find_top_matches_by_slice(
            _measure_names(names), filtered_probes, sorted(gram_sizes), max_limit
        )

    precomputed = probes.frame.select(
        "typed", "depth", "pattern", F.explode("listed").alias("name")
    )
    precomputed = _rank_suggestions(
        _assign_tiers(
            precomputed.withColumn("folded", fold_case_and_accents(F.col("name")))
        ),
        max_limit,
    )
    tasks = []
    if gram_sizes := probes.totals["indexed_sizes"]:
        trigrams = probes.frame.filter(uses_index).select("trigram").distinct()
        tasks.append(
            partial(find_matches, index.folded_names(trigrams), uses_index, gram_sizes)
        )
    if gram_sizes := probes.totals["short_sizes"]:
        tasks.append(
            partial(find_matches, index.folded_names(), needs_scan, gram_sizes)
        )
    return reduce(
        DataFrame.union, run_in_parallel(requests.sparkSession, *tasks), precomputed
    ).drop("depth")


def _measure_names(names: DataFrame) -> MeasuredFrame:
    return measure(
        names.select("name", "folded"), letters=F.expr("nvl(sum(length(folded)), 0)")
    )


def _find_top_matches_by_slice(
    names: MeasuredFrame, probes: MeasuredFrame, gram_sizes: Sequence[int], deepest: int
) -> DataFrame:
    """Search names slice by slice, pruning matches outside the current top k before sorting."""
    sort_key = F.expr("(tier, length(name) AS length, name)")

    def find_matches(
        df: DataFrame, probe_batch: MeasuredFrame, *keep: str
    ) -> DataFrame:
        pairs = _holders(df, probe_batch, gram_sizes)
        return _assign_tiers(
            pairs.filter(patterns.fits_inside("folded", "pattern")), *keep
        )

    def find_better_matches(df: DataFrame, probe_batch: MeasuredFrame) -> DataFrame:
        beats_cutoff = F.isnull("bar") | (sort_key < F.col("bar"))
        return find_matches(df, probe_batch, "bar").filter(beats_cutoff).drop("bar")

    estimated_pairs = min(
        names.totals["letters"] * len(gram_sizes), names.rows * probes.rows
    )
    first_slice, *remaining_slices = growing_slices(
        names.spread("name"), "name", estimated_pairs
    )
    top_matches = _rank_suggestions(
        run_in_passes(first_slice, probes, find_matches, by="typed"), deepest
    )
    for name_slice in remaining_slices:
        top_matches = materialize(top_matches)
        cutoffs = top_matches.filter("pos = depth").select(
            "typed", sort_key.alias("bar")
        )
        probes_with_cutoff = measure(probes.frame.join(cutoffs, "typed", "left"))
        new_matches = run_in_passes(
            name_slice, probes_with_cutoff, find_better_matches, by="typed", stored=True
        )
        top_matches = _rank_suggestions(
            top_matches.drop("pos").union(new_matches), deepest
        )
    return top_matches


def _holders(
    names: DataFrame, probes: MeasuredFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Join each probe to the names containing its ``key``, whose length is in ``gram_sizes``.

    A sliding window is taken at each offset of a name, and its prefixes are the join keys. Only
    the first occurrence of a key produces a pair, which avoids duplicates.
    """
    windows = find_all("folded", rf"(?s)(?=(.{{0,{max(gram_sizes)}}}))(?:.|\A)", 1)
    name_windows = names.select(
        "name", "folded", F.posexplode_outer(windows).alias("_start", "_window")
    )
    key_exprs = (
        f"if({f'length(_window) >= {size}' if size else '_start = 0'}, left(_window, {size}), NULL)"
        for size in gram_sizes
    )
    keyed_probes = replace(probes, frame=probes.frame.withColumn("_gram", F.col("key")))
    pairs = probe_join(name_windows, F.array(*map(F.expr, key_exprs)), keyed_probes)
    return pairs.filter("_start = 0 OR instr(folded, _gram) = _start + 1")


def _assign_tiers(pairs: DataFrame, *keep: str) -> DataFrame:
    tier = (
        F.when(patterns.fits_start("folded", "pattern"), 0)
        .when(patterns.fits_after_space("folded", "pattern"), 1)
        .otherwise(2)
    )
    return pairs.select("typed", "depth", tier.alias("tier"), "name", *keep)


def _rank_suggestions(candidates: DataFrame, deepest: int) -> DataFrame:
    return top_k(
        candidates,
        ["typed"],
        ["tier", F.length("name"), "name"],
        deepest,
        F.col("depth"),
    )
