"""Normalize request logs, parse their query syntax and deduplicate them into distinct searches.

Operators represent a request's category filter as ``scope``: the category, or an empty string for
the whole catalog. Unlike null, an empty string can be used as a join key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions.analysis import analyze, analyze_passages
from shelfscout.functions.query import all_lexemes, has_negation_only_group
from shelfscout.functions.text import (
    find_all,
    fold_case_and_accents,
    is_blank,
    null_to_empty,
)
from shelfscout.sources.scratch import MeasuredFrame, measure

DEFAULT_MAX_HITS = 20
WHOLE_CATALOG = ""

# Matches a quoted phrase (possibly unclosed or prefixed with a minus) or an unquoted token.
_QUERY_ITEM_PATTERN = r'(?U)-?"[^"]*+"?|[^\s"]++'


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Return one row per request, assuming rows with the same ``request_id`` are identical."""
    return log.distinct()


def with_defaults(requests: DataFrame) -> DataFrame:
    """Treat an empty category as no filter, default a null limit and clamp a negative one to 0."""
    return requests.withColumns(
        {
            "category": F.nullif("category", F.lit("")),
            "max_hits": F.greatest(
                F.coalesce("max_hits", F.lit(DEFAULT_MAX_HITS)), F.lit(0)
            ),
        }
    )


def normalize_requests(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop blank queries, deduplicate and apply defaults, retaining any ``extra_columns``."""
    requests = log.select("request_id", "q", "category", "max_hits", *extra_columns)
    return with_defaults(deduplicate_requests(requests.filter(~is_blank(F.col("q")))))


def category_scopes(category: Column | str) -> Column:
    """Return the scopes that include a product of this category."""
    return F.array_distinct(F.array(F.lit(WHOLE_CATALOG), category))


def in_scope() -> Column:
    """Return whether the row's ``category`` passes its ``scope`` filter."""
    return F.expr(f"scope = '{WHOLE_CATALOG}' OR scope = category")


def with_scope(requests: DataFrame) -> DataFrame:
    """Replace the optional ``category`` column with ``scope``."""
    scope = (
        null_to_empty("category")
        if "category" in requests.columns
        else F.lit(WHOLE_CATALOG)
    )
    return requests.withColumn("scope", scope).drop("category")


def digest(*columns: Column | str) -> Column:
    """Hash the columns into a short key (144 bits of SHA-256), stable across tasks and retries."""
    return F.base64(
        F.unhex(F.left(F.sha2(F.to_json(F.struct(*columns)), 256), F.lit(36)))
    )


def with_phrase(df: DataFrame, config: TextConfig) -> DataFrame:
    """Add ``phrase``, the (lexeme, shift) terms of ``q``, ignoring query syntax."""
    analyzed = df.withColumn("_placed", analyze(F.col("q"), config))
    return analyzed.select(*df.columns, F.expr(_terms("_placed")).alias("phrase"))


def with_query(df: DataFrame, config: TextConfig) -> DataFrame:
    """Add ``query``, the parsed form of ``q`` (see :mod:`shelfscout.functions.query`).

    Quotes delimit a phrase, a leading minus negates and a bare ``or`` starts a new OR group. Items
    without lexemes are dropped, and no input causes a syntax error.
    """
    item_texts = "transform(_items, item -> if(item = 'or', '', item))"
    or_positions = (
        "array_compact(transform(_items, (item, i) -> if(item = 'or', i, NULL)))"
    )
    items_by_group = """
        zip_with(
            array_prepend(_breaks, 0), array_append(_breaks, size(_items)),
            (low, high) -> array_distinct(filter(_placed.passage, i -> low <= i AND i <= high)))
    """
    lexemes_by_item = "transform(members, i -> filter(_placed, p -> p.passage = i))"
    clause = f"""
        named_struct('negated', startswith(_items[own[0].passage], '-'), 'terms', {_terms("own")})
    """
    query = f"""
        transform(
            filter({items_by_group}, members -> size(members) > 0),
            members -> transform({lexemes_by_item}, own -> {clause}))
    """
    return (
        df.withColumn(
            "_items",
            find_all(fold_case_and_accents(null_to_empty("q")), _QUERY_ITEM_PATTERN),
        )
        .withColumns(
            {
                "_placed": analyze_passages(F.expr(item_texts), config),
                "_breaks": F.expr(or_positions),
            }
        )
        .select(*df.columns, F.expr(query).alias("query"))
    )


def build_clause_table(requests: DataFrame, config: TextConfig) -> DataFrame:
    """Parse requests into rows of (request_id, grp, clause, shift, lexeme, negated)."""
    return (
        with_query(requests, config)
        .select("request_id", F.posexplode_outer("query").alias("grp", "clauses"))
        .select("request_id", "grp", F.posexplode("clauses").alias("clause", "found"))
        .select("request_id", "grp", "clause", "found.negated", F.inline("found.terms"))
        .withColumns({"grp": F.col("grp") + 1, "clause": F.col("clause") + 1})
        .select("request_id", "grp", "clause", "shift", "lexeme", "negated")
    )


def analyze_request_texts(log: DataFrame, config: TextConfig) -> DataFrame:
    """Return the lexemes and positions of each request's text, ignoring query syntax."""
    requests = deduplicate_requests(log.select("request_id", "q"))
    return requests.withColumn("placed", analyze(F.col("q"), config)).selectExpr(
        "request_id", "placed.lexeme AS lexemes", "placed.pos AS positions"
    )


@dataclass(frozen=True)
class SearchBatch:
    """A batch of requests and the deduplicated searches they map to.

    Requests with the same parsed query and scope share one search, which runs only once.
    """

    requests: DataFrame
    """The input rows, with ``scope`` in place of ``category`` and ``search_key`` added."""
    texts: MeasuredFrame
    """One row per ``q`` and ``scope``, with its ``search_key`` and largest ``max_hits``."""
    searches: DataFrame
    """One row per ``search_key`` with a non-empty ``query``, plus ``scope`` and limit ``depth``."""

    @property
    def deepest(self) -> int:
        """The largest ``max_hits`` of any request."""
        return self.texts.totals["deepest"] or 0

    @property
    def open_texts(self) -> int:
        """The number of query texts with a negation-only group."""
        return self.texts.totals["open_texts"]

    @property
    def is_scoped(self) -> bool:
        """Whether every request has a category filter."""
        return not self.texts.totals["unscoped_texts"]

    @property
    def lexemes(self) -> DataFrame:
        """The distinct ``lexeme`` values across all searches, including negated ones."""
        return self.texts.frame.select(
            F.explode(all_lexemes("query")).alias("lexeme")
        ).distinct()


def parse_batch(requests: DataFrame, config: TextConfig) -> SearchBatch:
    """Build a search batch from rows with ``q`` and optional ``category`` and ``max_hits``."""
    scoped = with_scope(requests).withColumn("q", null_to_empty("q"))
    limit = F.max(
        "max_hits" if "max_hits" in requests.columns else F.lit(DEFAULT_MAX_HITS)
    )
    parsed = with_query(
        scoped.groupBy("q", "scope").agg(limit.alias("max_hits")), config
    )
    texts = measure(
        parsed.withColumn("search_key", digest("query", "scope")),
        deepest=F.max("max_hits"),
        open_texts=F.count_if(has_negation_only_group("query")),
        unscoped_texts=F.count_if(F.col("scope") == WHOLE_CATALOG),
    )
    searches = texts.frame.filter("size(query) > 0").groupBy(
        "search_key", "query", "scope"
    )
    return SearchBatch(
        requests=scoped.join(
            texts.frame.select("q", "scope", "search_key"), ["q", "scope"]
        ),
        texts=texts,
        searches=searches.agg(F.max("max_hits").alias("depth")),
    )


def _terms(lexemes_expr: str) -> str:
    term = f"named_struct('lexeme', p.lexeme, 'shift', p.pos - {lexemes_expr}[0].pos)"
    return f"transform({lexemes_expr}, p -> {term})"
