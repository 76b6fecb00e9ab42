"""Mine synonym rules for search terms that have no match in the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions.analysis import analyze
from shelfscout.functions.text import (
    WORD,
    find_all,
    fold_case_and_accents,
    null_to_empty,
)
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.joins import look_up
from shelfscout.operators.matching import with_has_match
from shelfscout.operators.ordering import first_per_group
from shelfscout.operators.traffic import reformulations
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import materialize
from shelfscout.sources.store import Store
from shelfscout.sources.text_files import SYNONYM_FILE

LEARNED_RULES = "learned_rules"
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.5
# Query reformulations take priority because they are more reliable evidence than tags.
EVIDENCE_ORDER = ("reformulation", "tag")
# A source within this edit distance of its target is a typo, already handled by the typo fallback.
MAX_TYPO_EDITS = 2


def propose_rules(
    index: CatalogTables, search_log: DataFrame, config: TextConfig
) -> DataFrame:
    """Return rules as (source, target, evidence, support, confidence), at most one per source.

    Evidence is either 'reformulation' (shoppers replaced these words after a failed search) or
    'tag' (a searched tag and a product name word cover roughly the same products). Typos and
    prefixes are excluded. A rule is kept only if it is safe to add to ``config``: its source
    currently has no matches, its target has at least one, and no existing rule applies to either.
    """
    candidate_dfs = run_in_parallel(
        search_log.sparkSession,
        lambda: _candidates_from_reformulations(index, search_log),
        lambda: _candidates_from_tags(index.products, search_log),
    )
    labelled = [
        df.withColumn("evidence", F.lit(kind))
        for kind, df in zip(EVIDENCE_ORDER, candidate_dfs)
    ]
    candidates = materialize(
        reduce(DataFrame.unionByName, labelled)
        .filter(
            (F.col("support") >= MIN_SUPPORT) & (F.col("confidence") >= MIN_CONFIDENCE)
        )
        .filter(~_is_typo_or_prefix())
        .withColumns(
            {f"{s}_lexemes": analyze(F.col(s), config) for s in ("source", "target")}
        )
    ).filter(
        _has_no_stop_words_or_synonyms("source")
        & _has_no_stop_words_or_synonyms("target")
    )

    phrases = candidates.selectExpr(
        "explode(array(source, target)) AS phrase"
    ).distinct()
    flagged = with_has_match(
        index, phrases.selectExpr("phrase", """'"' || phrase || '"' AS q""")
    )
    matched_phrases = materialize(flagged.filter("matched").select("phrase"))
    valid_rules = candidates.join(
        matched_phrases.toDF("source"), "source", "left_anti"
    ).join(matched_phrases.toDF("target"), "target", "left_semi")
    priority = F.array_position(F.lit(list(EVIDENCE_ORDER)), F.col("evidence"))
    order = [priority, F.desc("support"), F.desc("confidence"), "source", "target"]
    top_rules = first_per_group(
        valid_rules.withColumn("stems", F.col("source_lexemes.lexeme")),
        ["stems"],
        order,
    )
    return top_rules.select("source", "target", "evidence", "support", "confidence")


def publish_rules(rules: DataFrame, store: Store) -> DataFrame:
    """Publish the rules as a table and as a synonym file, and return the table."""
    draft = store.draft()
    stored = draft.write(LEARNED_RULES, rules)
    lines = stored.selectExpr("source || ' : ' || target AS value").orderBy("value")
    draft.write(SYNONYM_FILE, lines, fmt="text")
    draft.publish()
    return stored


def _candidates_from_reformulations(
    index: CatalogTables, search_log: DataFrame
) -> DataFrame:
    """Build candidates from the words that differ between a failed query and the next one."""
    failed_tokens = _tokenize("failed_text")
    next_tokens = _tokenize("next_text")
    substitutions = reformulations(index, search_log).select(
        F.array_join(F.array_except(failed_tokens, next_tokens), " ").alias("source"),
        F.array_join(F.array_except(next_tokens, failed_tokens), " ").alias("target"),
        F.col("sessions").alias("votes"),
    )
    return _with_confidence(substitutions).withColumnRenamed("votes", "support")


def _candidates_from_tags(products: DataFrame, search_log: DataFrame) -> DataFrame:
    """Pair searched tags with name words, scored by the Jaccard index of their product sets."""
    query_counts = search_log.groupBy(
        F.array_join(_tokenize("q"), " ").alias("source")
    ).agg(F.count_distinct("request_id").alias("support"))
    sources = F.array_distinct(
        F.transform("tags", lambda tag: F.array_join(_tokenize(tag), " "))
    )
    words = F.array_distinct(_tokenize("name"))
    product_terms = products.select(sources.alias("sources"), words.alias("words"))
    product_tags = product_terms.selectExpr("explode(sources) AS source", "words")
    pairs = product_tags.selectExpr("source", "explode(words) AS target").groupBy(
        "source", "target"
    )
    tag_counts = (
        product_tags.groupBy("source")
        .agg(F.count("*").alias("with_tag"))
        .join(query_counts, "source")
    )
    name_words = product_terms.selectExpr("explode(words) AS target")
    word_counts = name_words.groupBy("target").agg(F.count("*").alias("with_word"))
    pair_counts = look_up(
        look_up(pairs.count(), tag_counts, ["source"], "inner"), word_counts, ["target"]
    )
    confidence = "count / (with_tag + with_word - count) AS confidence"
    return pair_counts.selectExpr("source", "target", "support", confidence)


def _is_typo_or_prefix() -> Column:
    """Check whether the source is a typo or prefix of the target or of any word in it."""
    condition = (
        f"levenshtein(source, meant) <= {MAX_TYPO_EDITS} OR startswith(meant, source)"
    )
    return F.expr(
        f"exists(array_append(split(target, ' '), target), meant -> {condition})"
    )


def _with_confidence(votes: DataFrame) -> DataFrame:
    """Sum ``votes`` per (source, target) and divide by the source total to get ``confidence``."""
    pairs = materialize(
        votes.groupBy("source", "target").agg(F.sum("votes").alias("votes"))
    )
    totals = pairs.groupBy("source").agg(F.sum("votes").alias("all_votes"))
    joined = look_up(pairs, totals, ["source"], "inner")
    return joined.selectExpr(
        "source", "target", "votes", "votes / all_votes AS confidence"
    )


def _tokenize(text: Column | str) -> Column:
    return find_all(fold_case_and_accents(null_to_empty(text)), WORD)


def _has_no_stop_words_or_synonyms(col_name: str) -> Column:
    """Check that the phrase is non-empty, with no stop words or words rewritten by a rule."""
    no_stop_words = f"size({col_name}_lexemes) = size(split({col_name}, ' '))"
    return F.expr(
        f"{no_stop_words} AND NOT array_contains({col_name}_lexemes.replaced, true)"
    )
