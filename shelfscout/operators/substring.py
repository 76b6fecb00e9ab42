"""Raw substring search, used as the baseline for full-text search.

Matching is case-insensitive and accent-sensitive. Wildcards in a term are interpreted, not escaped.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions import patterns
from shelfscout.operators.joins import probe_join
from shelfscout.sources.scratch import MeasuredFrame, measure

GRAM_SIZES = (1, 2, 3, 5)


def find_substring_matches(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (term_id, id, in_name, in_description) where the name or description contains a term.

    A term is only checked against products that contain its longest wildcard-free literal. An
    Aho-Corasick automaton finds all such literals in a single pass over each text. If the terms
    are too large to broadcast, they are joined to the products on a short n-gram instead.
    """
    term_patterns = with_pattern(terms.filter("term IS NOT NULL")).select(
        "term_id", "pattern"
    )
    probes = measure(term_patterns.withColumn("key", F.col("pattern.literal")))
    product_text = F.concat_ws(" ", "_name", "_description")
    if probes.fits_broadcast:
        join_keys = _contained_probe_keys(product_text, probes)
    else:
        probes = measure(
            term_patterns.withColumn(
                "key", patterns.anchor_ngram("pattern", GRAM_SIZES)
            )
        )
        join_keys = patterns.char_ngrams(product_text, GRAM_SIZES)
    return (
        probe_join(
            lowercase_product_texts(products),
            join_keys,
            probes,
            bulky=["_name", "_description"],
        )
        .select(
            "term_id",
            "id",
            *(
                is_match.alias(name)
                for name, is_match in pattern_match_columns().items()
            ),
        )
        .filter("in_name OR in_description")
    )


def with_pattern(terms: DataFrame) -> DataFrame:
    """Add the lowercase infix ``pattern`` for each ``term``."""
    return terms.withColumn("pattern", patterns.infix_pattern("lower(term)"))


def lowercase_product_texts(products: DataFrame) -> DataFrame:
    """Select ``id`` and the lowercased text columns used by :func:`pattern_match_columns`."""
    return products.selectExpr(
        "id", "lower(name) AS _name", "lower(description) AS _description"
    )


def pattern_match_columns() -> dict[str, Column]:
    """Return the ``in_name`` and ``in_description`` match flags for the row's pattern."""
    return {
        f"in{column}": F.coalesce(patterns.fits_inside(column, "pattern"), F.lit(False))
        for column in ("_name", "_description")
    }


def _contained_probe_keys(text: Column, probes: MeasuredFrame) -> Column:
    """Return the distinct probe keys that occur in the text, always including the empty key."""
    automaton = ahocorasick.Automaton()
    for key in probes.frame.select("key").toArrow()["key"].to_pylist():
        automaton.add_word(key, key)
    if not automaton:
        return F.lit([""])
    automaton.make_automaton()
    broadcast_automaton = probes.frame.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("array<string>")
    def find_keys(texts: pa.Array) -> pa.Array:
        iter_matches = broadcast_automaton.value.iter
        matched_keys = (
            ["", *{key for _, key in iter_matches(value)}]
            for value in texts.to_pylist()
        )
        return pa.array(matched_keys, pa.list_(pa.string()))

    return find_keys(text)
