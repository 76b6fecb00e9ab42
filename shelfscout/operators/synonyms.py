"""Parse synonym rules, resolve rule chains and measure their impact on matching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions.analysis import analyze_passages
from shelfscout.functions.text import tokens
from shelfscout.operators.comparison import MultiConfigAnalysis
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import MeasuredFrame, materialize, measure

LOG = logging.getLogger(__name__)

# The text config is broadcast, so its distinct stop words or active rules must fit in this limit.
MAX_CONFIG_BYTES = 512 << 20


def build_base_config(stop_words: DataFrame) -> TextConfig:
    """Build a config with the stop words from the ``word`` column and no synonyms."""
    words = _collect_config_entries(
        measure(stop_words.select("word").distinct()), "stop words"
    )
    return TextConfig(stop_words=frozenset(words["word"]))


def synonym_config(rules: DataFrame, base: TextConfig) -> TextConfig:
    """Return ``base`` with the active rules from :func:`parse_rules`, warning on invalid lines."""
    active_rules, (invalid_count, first_invalid_line) = run_in_parallel(
        rules.sparkSession,
        lambda: _collect_config_entries(
            measure(rules.filter("status = 'active'")), "synonym rules"
        ),
        rules.filter("source IS NULL").agg(F.count("*"), F.min("line_no")).first,
    )
    if invalid_count:
        LOG.warning(
            "Skipping %d unusable synonym lines, the first in line %d",
            invalid_count,
            first_invalid_line,
        )
    sides = (map(tuple, active_rules[side]) for side in ("source", "target"))
    return base.with_synonyms(dict(zip(*sides, strict=True)))


def parse_rules(lines: DataFrame, config: TextConfig) -> DataFrame:
    """Parse ``source : target`` lines into (line_no, source, target, status).

    Blank lines and ``#`` comments are skipped. The status is 'bad_syntax', 'stop_word',
    'overridden' (a later valid line has the same source) or 'active'. Invalid lines have a null
    source and target.
    """
    sides = F.split("line", ":")
    error_expr = """
        CASE WHEN size(sides) != 2 OR exists(sides, side -> size(side) = 0) THEN 'bad_syntax'
             WHEN size(placed) < size(flatten(sides)) THEN 'stop_word' END
    """
    parsed = materialize(
        lines.filter(F.col("line").rlike(r"(?U)\A\s*+[^#]"))
        .withColumn("sides", F.transform(sides, tokens))
        .withColumn("placed", analyze_passages(sides, config.without_synonyms()))
        .selectExpr("line_no", "placed", f"{error_expr} AS fault")
        .selectExpr(
            "line_no",
            "if(fault IS NULL, filter(placed, p -> p.passage = 0).lexeme, NULL) AS source",
            "if(fault IS NULL, filter(placed, p -> p.passage = 1).lexeme, NULL) AS target",
            "fault",
        )
    )
    latest_lines = parsed.groupBy("source").agg(F.max("line_no").alias("line_no"))
    return parsed.join(
        latest_lines.selectExpr("line_no", "'active' AS won"), "line_no", "left"
    ).selectExpr(
        "line_no", "source", "target", "coalesce(fault, won, 'overridden') AS status"
    )


def resolve_chains(rules: DataFrame) -> DataFrame:
    """Resolve each active rule transitively to its final target, or flag it as cyclic.

    Uses pointer jumping: each iteration doubles the length of the unresolved paths. If an
    iteration resolves no new path, all remaining paths lead into a cycle.
    Returns (line_no, source, final_target, hops, cyclic).
    """
    paths = rules.filter("status = 'active' AND source != target").selectExpr(
        "line_no", "source", "target", "1L AS hops", "false AS ended"
    )
    paths, resolved_count = materialize(paths), 0
    while True:
        successors = paths.selectExpr(
            "source AS target", "struct(target, hops, ended) AS next"
        )
        extended_paths = measure(
            paths.join(successors, "target", "left").selectExpr(
                "line_no",
                "source",
                "nvl(next.target, target) AS target",
                "hops + nvl(next.hops, 0) AS hops",
                "nvl(next.ended, true) AS ended",
            ),
            ended=F.count_if("ended"),
        )
        if extended_paths.totals["ended"] == resolved_count:
            break
        paths = extended_paths.frame
        resolved_count = extended_paths.totals["ended"]
    return paths.selectExpr(
        "line_no",
        "source",
        "if(ended, target, NULL) AS final_target",
        "if(ended, int(hops), NULL) AS hops",
        "NOT ended AS cyclic",
    )


def compute_synonym_impact(
    products: DataFrame, terms: DataFrame, config: TextConfig
) -> DataFrame:
    """Count each term's matches without and with synonyms, and the matches gained and lost."""
    analysis = MultiConfigAnalysis(
        products, terms, plain=config.without_synonyms(), rewritten=config
    )
    old_counts, new_counts = run_in_parallel(
        products.sparkSession,
        lambda: analysis.count("plain"),
        lambda: analysis.count("rewritten", kept=("plain", "plain")),
    )
    return old_counts.join(new_counts, "term_id").selectExpr(
        "term_id",
        "plain_matches AS old_matches",
        "rewritten_matches AS new_matches",
        "rewritten_matches - kept AS gained",
        "plain_matches - kept AS lost",
    )


def compute_mismatch_losses(
    products: DataFrame, terms: DataFrame, config: TextConfig
) -> DataFrame:
    """Count the matches each term loses if synonyms apply only at index time or query time."""
    analysis = MultiConfigAnalysis(
        products, terms, plain=config.without_synonyms(), rewritten=config
    )
    counts = analysis.count(
        "rewritten",
        by_plain_index=("plain", "rewritten"),
        by_plain_query=("rewritten", "plain"),
    )
    return counts.selectExpr(
        "term_id",
        "rewritten_matches AS right_matches",
        "rewritten_matches - by_plain_index AS lost_plain_index",
        "rewritten_matches - by_plain_query AS lost_plain_query",
    )


def _collect_config_entries(entries: MeasuredFrame, label: str) -> dict[str, list]:
    if entries.size > MAX_CONFIG_BYTES:
        raise ValueError(
            f"{entries.rows} different {label} are too many to send to every executor"
        )
    return entries.frame.toArrow().to_pydict()
