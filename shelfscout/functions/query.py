"""Expressions for matching and scoring a search document against a parsed query.

A query is a list of groups combined with OR. A group is a list of ``(negated, terms)`` clauses
combined with AND. A clause's ``(lexeme, shift)`` terms form a phrase.

The functions take SQL expressions, usually column names. Those that inspect a document read the
row's ``lexeme_list`` (see :func:`lexeme_list`), ``positions`` and ``weights`` columns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.kernels.covers import WEIGHT_VALUES, cover_density

# Expressions that must avoid lambdas are unrolled for this many lexemes.
_FEW_LEXEMES, _WEIGHED_LEXEMES = 3, 4
_LONG_DOCUMENT_THRESHOLD = 64
_ALL_NEGATED_SQL = "clauses -> forall(clauses, c -> c.negated)"
_POSITIVE_TERMS_SQL = (
    "flatten(array_distinct(filter(clauses, c -> NOT c.negated)).terms)"
)


def has_negation_only_group(query: str) -> Column:
    """Check for a group of only negated clauses, which matches documents with no query terms."""
    return F.expr(f"exists({query}, {_ALL_NEGATED_SQL})")


def is_plain(query: str) -> Column:
    """Check whether the query has no phrases or negations, so matching needs no positions."""
    return F.expr(f"forall(flatten({query}), c -> NOT c.negated AND size(c.terms) = 1)")


def all_lexemes(query: str) -> Column:
    """Return the distinct lexemes in the query, including negated ones."""
    return F.expr(f"array_distinct(flatten(flatten({query}).terms).lexeme)")


def required_sets(query: str) -> Column:
    """Return the set of required lexemes for each group that has positive terms."""
    lexeme_sets = (
        f"transform({query}, clauses -> array_distinct({_POSITIVE_TERMS_SQL}.lexeme))"
    )
    return F.expr(f"filter({lexeme_sets}, words -> size(words) > 0)")


def candidate_sets(query: str) -> Column:
    """Return :func:`required_sets`, appending an empty set if :func:`has_negation_only_group`."""
    empty_sets = F.array_repeat(
        F.array().cast("array<string>"), has_negation_only_group(query).cast("int")
    )
    return F.concat(required_sets(query), empty_sets)


def exclusion_sets(query: str) -> Column:
    """Return the lexeme set of each clause in the query's first negation-only group.

    A document can only be excluded if it contains at least one of these sets in full.
    """
    negated_group = f"get(filter({query}, {_ALL_NEGATED_SQL}), 0)"
    return F.expr(f"transform({negated_group}, c -> array_distinct(c.terms.lexeme))")


def scoring_terms(query: str) -> Column:
    """Return (grp, shift, lexeme) for the terms of all non-negated clauses, in order."""
    to_term_struct = (
        "t -> named_struct('grp', grp, 'shift', t.shift, 'lexeme', t.lexeme)"
    )
    to_group_terms = (
        f"(clauses, grp) -> transform({_POSITIVE_TERMS_SQL}, {to_term_struct})"
    )
    return F.expr(f"flatten(transform({query}, {to_group_terms}))")


def lexeme_list(lexemes: str = "lexemes") -> Column:
    """Join a document's ``lexemes`` into a comma-separated string. Lexemes never contain commas.

    Inside a lambda, Spark searches this string about ten times as fast as an array.
    """
    return F.concat_ws(",", lexemes)


def prune_document_lexemes(pairs_df: DataFrame, lexemes: str) -> DataFrame:
    """Prune long documents to the given lexemes when there are at most ``_FEW_LEXEMES`` of them.

    This uses no lambdas, so it runs within a join's generated code. Downstream steps then copy
    and search a few entries per row instead of the whole document.
    """
    indices = range(_FEW_LEXEMES)
    should_prune = f"size({lexemes}) <= {_FEW_LEXEMES} AND size(positions) > {_LONG_DOCUMENT_THRESHOLD}"
    slot_exprs = [
        f"if({should_prune}, {_lexeme_index_sql(f'get({lexemes}, {i})')}, NULL) AS _slot{i}"
        for i in indices
    ]
    matched_lexemes = ", ".join(
        f"if(_slot{i} >= 0, get({lexemes}, {i}), '')" for i in indices
    )
    pruned_exprs = {"lexeme_list": f"concat_ws(',', {matched_lexemes})"}
    for col_name in ("positions", "weights"):
        pruned_exprs[col_name] = (
            "array(" + ", ".join(f"get({col_name}, _slot{i})" for i in indices) + ")"
        )
    return pairs_df.selectExpr("*", *slot_exprs).selectExpr(
        *(
            (
                f"if({should_prune}, {pruned_exprs[c]}, {c}) AS {c}"
                if c in pruned_exprs
                else c
            )
            for c in pairs_df.columns
        )
    )


def contains_all_lexemes(lexemes: str) -> Column:
    """Check whether the document contains all of the lexemes, at any position."""
    return F.expr(_contains_all_sql(lexemes))


def contains_any_lexeme_set(lexeme_sets: str) -> Column:
    """Check whether the document contains all lexemes of at least one set."""
    return F.expr(f"exists({lexeme_sets}, words -> {_contains_all_sql('words')})")


def count_matching_lexemes(lexemes: str, weight: str = "") -> Column:
    """Count the given lexemes found in the document, optionally filtered by weight letter."""
    return F.expr(
        f"size(filter({lexemes}, word -> contains({_weights_sql('word')}, '{weight}')))"
    )


def phrase_starts(terms: str) -> Column:
    """Return the phrase's start positions in ascending order, or null if any lexeme is missing."""
    return F.expr(_phrase_starts_sql(terms))


def weight_at(lexeme: str, pos: str) -> Column:
    """Return the weight letter of the lexeme's occurrence at the given position."""
    occurrence_idx = f"int(array_position({_positions_sql(lexeme)}, {pos}))"
    return F.expr(f"substr({_weights_sql(lexeme)}, {occurrence_idx}, 1)")


def matches(query: str, document: str | None = None) -> Column:
    """Check whether the row's document, or the ``document`` struct if given, matches the query."""
    starts = _phrase_starts_sql("c.terms", f"{document}." if document else "")
    has_phrase = f"coalesce(size({starts}) > 0, false)"
    return F.expr(
        f"exists({query}, clauses -> forall(clauses, c -> {has_phrase} != c.negated))"
    )


def locate_terms(terms: str) -> Column:
    """Look up the document positions and weights for each of a query's :func:`scoring_terms`."""
    term_struct = f"struct(t.grp, t.shift, {_positions_sql('t.lexeme')}, {_weights_sql('t.lexeme')})"
    return F.expr(f"transform({terms}, t -> {term_struct})")


def cover_rank(located_terms: Column) -> Column:
    """Compute the cover density rank from the output of :func:`locate_terms`.

    A cover is a minimal span containing all non-negated clauses of some group. Its score is the
    harmonic mean of the weights of its query terms, divided by one plus the number of other
    positions in the span. The rank is the sum over all covers.
    """

    @F.arrow_udf("float")
    def rank_covers(batch: pa.Array) -> pa.Array:
        return cover_density(batch)

    return rank_covers(located_terms)


def hash_lexemes(lexemes: str) -> Column:
    """Hash lexemes to 64-bit integers, which are much faster to search in a join than strings."""
    return F.expr(f"transform({lexemes}, word -> xxhash64(word))")


def summed_weights() -> Column:
    """Return the total weight, in tenths, of each lexeme in the document."""
    total_weight = f"if(own >= 'D', octet_length(own), {_weight_tenths_sql('own')})"
    return F.expr(f"transform(weights, own -> {total_weight})")


def rank_upper_bound(hashes: str) -> Column:
    """Compute a cheap upper bound on :func:`cover_rank` from a query's :func:`hash_lexemes` output.

    Covers start at distinct positions, and weights never increase along a document, so no cover
    scores more than the weight of its first term. The bound is therefore the total weight of all
    query lexemes. The first ``_WEIGHED_LEXEMES`` are looked up in the row's ``_codes`` and
    ``_tenths`` (see :func:`summed_weights`); the rest are assumed to have weight ``_heaviest``.
    """
    known_weights = (
        f"nvl(get(_tenths, int(array_position(_codes, get({hashes}, {i}))) - 1), 0D)"
        for i in range(_WEIGHED_LEXEMES)
    )
    remaining_bound = f"greatest(size({hashes}) - {_WEIGHED_LEXEMES}, 0) * _heaviest"
    return F.expr(f"float(({' + '.join(known_weights)} + {remaining_bound}) / 10)")


def _weight_tenths_sql(weight_letters: str) -> str:
    for letter, weight in WEIGHT_VALUES.items():
        if weight > 0.1:
            weight_letters = f"replace({weight_letters}, '{letter}', repeat('.', {round(10 * weight)}))"
    return f"coalesce(octet_length({weight_letters}), 0)"


def _lexeme_index_sql(lexeme: str, prefix: str = "") -> str:
    return f"find_in_set({lexeme}, {prefix}lexeme_list) - 1"


def _contains_all_sql(lexemes: str) -> str:
    return f"forall({lexemes}, word -> find_in_set(word, lexeme_list) > 0)"


def _positions_sql(lexeme: str, prefix: str = "") -> str:
    return f"get({prefix}positions, {_lexeme_index_sql(lexeme, prefix)})"


def _weights_sql(lexeme: str) -> str:
    return f"get(weights, {_lexeme_index_sql(lexeme)})"


def _phrase_starts_sql(terms: str, prefix: str = "") -> str:
    first_positions = _positions_sql(f"get({terms}, 0).lexeme", prefix)
    shifted_positions = (
        f"transform({_positions_sql('t.lexeme', prefix)}, p -> p - t.shift)"
    )
    remaining_terms = f"slice({terms}, 2, size({terms}))"
    return f"aggregate({remaining_terms}, {first_positions}, (found, t) -> array_intersect(found, {shifted_positions}))"
