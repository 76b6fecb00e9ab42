"""Set containment join: find the documents containing all lexemes of a set, for many sets at once.

Each set is compared only with documents that contain its rarest lexeme. That equi-join is the only
matching step whose size depends on both inputs; all other checks are evaluated on the joined row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions import query as Q
from shelfscout.functions.analysis import DOCUMENT_COLUMNS
from shelfscout.operators.joins import (
    probe_join,
    sort_keys_by_frequency,
    filter_candidate_pairs,
)
from shelfscout.operators.requests import in_scope
from shelfscout.sources.scratch import MeasuredFrame, measure

LARGE_COLUMNS = (*DOCUMENT_COLUMNS, "lexeme_list", "_codes", "_tenths")
# Given an upper bound on a pair's rank, returns whether to keep the pair as a candidate.
Prefilter = Callable[[Column], Column]

_BITMAP_WORDS = 4
_JOIN_COLUMNS = (
    "_heaviest",
    "_bitmap",
    "_codes",
    "_tenths",
    "_word_codes",
    "_code1",
    "_code2",
)


def containment_probes(
    searches: DataFrame, sets: Column, lexeme_counts: DataFrame, **carried: Column
) -> MeasuredFrame:
    """Build one probe for each of a search's lexeme ``sets``, keyed by the set's rarest lexeme.

    ``searches`` must have a unique ``search_key``, a ``scope``, and a ``words`` array of every
    lexeme that will be looked up for it. An empty set must come last. The ``pairs`` total is the
    number of documents joined by lexeme across all probes. Probes keep the columns of ``searches``;
    use ``carried`` to replace any of them with smaller values.
    """
    scope_keys = F.array(_scope_key(F.col("scope")))
    exploded_sets = (
        searches.withColumns({"_earlier": sets, **carried})
        .selectExpr("*", "posexplode_outer(_earlier) AS (_route, _set)")
        .withColumns(
            {
                "_earlier": F.expr("slice(_earlier, 1, _route)"),
                "_set": F.when(F.expr("size(_set) = 0"), scope_keys).otherwise(
                    F.col("_set")
                ),
            }
        )
    )
    probes = sort_keys_by_frequency(
        exploded_sets, ["search_key", "_route"], "_set", lexeme_counts
    ).selectExpr(
        *searches.columns,
        "_set[0] AS key",
        "get(_set, 1) AS _second",
        *(
            f"if(size(_set) > {n}, xxhash64(get(_set, {n})), NULL) AS _code{n}"
            for n in (1, 2)
        ),
        "slice(_set, 3, size(_set)) AS _rest",
        "_earlier",
        "_route = 0 AND size(_set) <= 2 AS _settled",
        "_counts[0] AS _holders",
    )
    probes = probes.withColumn("_word_codes", Q.hash_lexemes("words"))
    return measure(probes, pairs=F.expr("nvl(sum(_holders), 0)"))


def with_lookup_lists(documents: DataFrame) -> DataFrame:
    """Precompute the arrays used by the join predicates, for documents that are joined repeatedly."""
    if "_codes" in documents.columns:
        return documents
    return documents.withColumns(
        {"_codes": Q.hash_lexemes("lexemes"), "_tenths": Q.summed_weights()}
    )


def containment_join(
    documents: DataFrame,
    probes: MeasuredFrame,
    *,
    open_scopes: Column | None = None,
    screen: Prefilter | None = None,
    condition: Column | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Return one row per search and in-scope document that contains any of the search's sets.

    An empty set matches documents whose ``open_scopes`` include the search's scope. ``screen`` is
    a cheap prefilter evaluated in the join; ``condition`` is an expensive predicate evaluated after
    it. ``extra_columns`` are added to the pairs that pass. A shuffle join checks the scope, the
    second lexeme and the prefilter against a summary of each document, and only the remaining
    pairs are shuffled again. Callers that retain little of the output can avoid that shuffle too
    with :func:`shelfscout.operators.joins.run_in_passes`.
    """
    join_keys = F.col("lexemes")
    if open_scopes is not None:
        join_keys = F.concat(join_keys, F.transform(open_scopes, _scope_key))
    hash_checks = (
        f"(_code{n} IS NULL OR array_contains(_codes, _code{n}))" for n in (1, 2)
    )
    candidate_filter = in_scope() & F.expr(" AND ".join(hash_checks))
    summary_filter = in_scope() & (F.isnull("_second") | _might_contain("_second"))
    if screen is not None:
        candidate_filter &= screen(Q.rank_upper_bound("_word_codes"))
        max_remaining_weight = "(size(words) - int(_key_weight > 0)) * _heaviest"
        summary_filter &= screen(
            F.expr(f"float((_key_weight + {max_remaining_weight}) / 10)")
        )
    candidate_filter &= F.expr(
        "_second IS NULL OR find_in_set(_second, lexeme_list) > 0"
    )
    # Avoid duplicates: a document containing an earlier set is emitted by that set's probe.
    exact_filter = F.col("_settled") | (
        Q.contains_all_lexemes("_rest") & ~Q.contains_any_lexeme_set("_earlier")
    )
    if condition is not None:
        exact_filter &= condition
    max_weight = F.expr("nvl(array_max(_tenths), 0D)")
    prepared = with_lookup_lists(documents).withColumns(
        {
            "lexeme_list": Q.lexeme_list(),
            "_heaviest": max_weight,
            "_bitmap": _bitmap("lexemes"),
        }
    )
    summary = {"_key_weight": F.expr("nvl(get(_tenths, _place), 0D)")}
    candidates = probe_join(
        prepared, join_keys, probes, LARGE_COLUMNS, summary, summary_filter
    ).filter(candidate_filter)
    candidates = candidates.drop(*_JOIN_COLUMNS)
    pairs = filter_candidate_pairs(
        Q.prune_document_lexemes(candidates, "words"), exact_filter, **extra_columns
    )
    return pairs.drop("words", "_second", "_rest", "_earlier", "_settled", "_holders")


def _bitmap_position(lexeme: str) -> tuple[str, str]:
    """Return SQL expressions for a lexeme's word index and bit mask in the bitmap."""
    return (
        f"pmod(hash({lexeme}) >> 6, {_BITMAP_WORDS})",
        f"shiftleft(1L, hash({lexeme}) & 63)",
    )


def _bitmap(lexemes: str) -> Column:
    word_index, mask = _bitmap_position("lexeme")
    bits = f"aggregate({lexemes}, 0L, (bits, lexeme) -> bits | if({word_index} = n, {mask}, 0))"
    return F.expr(f"transform(sequence(0, {_BITMAP_WORDS - 1}), n -> {bits})")


def _might_contain(lexeme: str) -> Column:
    word_index, mask = _bitmap_position(lexeme)
    return F.expr(f"(_bitmap[{word_index}] & {mask}) != 0")


def _scope_key(scope: Column) -> Column:
    """Return the join key for a whole scope. The leading space prevents collisions with lexemes."""
    return F.concat(F.lit(" "), scope)
