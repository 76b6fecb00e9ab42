"""Evaluate web captures against URL blocklists and allowlists as of their fetch time.

Each list is a changelog of entries: (list_name, pattern, action, dated_at, expires_at). A 'block'
or 'allow' action is valid from its date until it expires or is superseded by the same list's next
entry for that pattern, such as a 'remove'. A pattern is a host, which also matches its subdomains,
with an optional path, which also matches its subpaths.

A pattern's history is split into epochs, one per day with entries. The as-of join first looks up a
capture's epoch and then joins only that epoch's intervals, so neither a hot host nor a long
history causes row explosion or a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.llm.columns import let
from shelfscout.llm.staging import stage, workspace

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")
# Tie-break order for entries with the same list, pattern and timestamp, lowest precedence first.
ACTIONS = ("allow", "block", "remove")

_RULE_KEY_COLUMNS = ("list_name", "pattern")
_MICROS_PER_DAY = 86_400_000_000
# Optional scheme and userinfo, host (group 1), optional port, and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or pattern, without port, wildcard or outer dots."""
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("*."))


def _extract_path_segments(url: Column | str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to (list_name, pattern, action, valid_from, valid_to) intervals.

    The start is inclusive, the end is exclusive, and a null end is unbounded. Intervals for the
    same list and pattern never overlap. Entries missing a list, host, date or known action are
    dropped, and duplicates count once. If action and timestamp tie, the latest expiry wins.
    """
    action_rank = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    precedence = F.struct(
        action_rank.alias("rank"), F.isnull("expires_at"), "expires_at"
    )
    events_df = (
        entries.dropna(subset=["list_name", "dated_at"])
        .filter((action_rank > 0) & (extract_host("pattern") != ""))
        .withColumn(
            "pattern",
            F.concat_ws(
                "/", extract_host("pattern"), _extract_path_segments("pattern")
            ),
        )
        .groupBy(*_RULE_KEY_COLUMNS, "dated_at")
        .agg(F.max(precedence).alias("event"))
        .withColumn("day", _epoch_day("dated_at"))
    )
    days_df = events_df.groupBy(*_RULE_KEY_COLUMNS, "day").agg(
        F.min("dated_at").alias("first")
    )
    next_epoch_start = F.lead("first").over(
        Window.partitionBy(*_RULE_KEY_COLUMNS).orderBy("day")
    )
    next_in_day = F.lead("dated_at").over(
        Window.partitionBy(*_RULE_KEY_COLUMNS, "day").orderBy("dated_at")
    )
    return (
        events_df.join(
            days_df.withColumn("next_day", next_epoch_start),
            [*_RULE_KEY_COLUMNS, "day"],
        )
        .select(
            *_RULE_KEY_COLUMNS,
            F.element_at(F.lit(list(ACTIONS)), F.col("event.rank").cast("int")).alias(
                "action"
            ),
            F.col("dated_at").alias("valid_from"),
            F.least(next_in_day, "next_day", "event.expires_at").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` to each capture (url, fetched_at), replacing same-named columns.

    The most specific entry active at fetch time applies: the longest host, then the longest path.
    Ties prefer block over allow, and then the list whose name sorts last. A capture with no
    matching entry, such as one with a null or empty URL or a null fetch time, is not blocked and
    has nulls in the other verdict columns. Duplicates are preserved. Empty lists block nothing.
    """
    packed_df = captures.select("url", "fetched_at", F.struct("*").alias("row"))
    with workspace(captures.sparkSession) as ws:
        intervals = ws.stage(
            validity_intervals(entries).withColumn("day", _epoch_day("valid_from")),
            labels=F.max(F.size(F.split(extract_host("pattern"), r"\."))),
            segments=F.max(F.size(_extract_path_segments("pattern"))),
        )
        epochs = ws.stage(
            intervals.frame.groupBy(*_RULE_KEY_COLUMNS, "day")
            .agg(F.min("valid_from").alias("start"))
            .groupBy(*_RULE_KEY_COLUMNS)
            .agg(F.collect_list("start").alias("starts"))
        )
        max_depths = (intervals.totals[name] or 0 for name in ("labels", "segments"))
        candidate_patterns = F.explode_outer(
            _covering_patterns("url", *max_depths)
        ).alias("pattern")
        fetched_at = F.col("fetched_at")
        epoch_start = F.array_max(F.filter("starts", lambda start: start <= fetched_at))
        matches_df = (
            packed_df.select("url", "fetched_at", candidate_patterns)
            .join(epochs.join_side, "pattern")
            .select(
                "url",
                "fetched_at",
                *_RULE_KEY_COLUMNS,
                _epoch_day(epoch_start).alias("day"),
            )
            .join(intervals.join_side, [*_RULE_KEY_COLUMNS, "day"])
            .filter(
                "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
            )
            .withColumn("blocked", F.col("action") == "block")
        )
        precedence = F.struct(
            F.length(extract_host("pattern")), F.length("pattern"), *VERDICT_COLUMNS
        )
        verdicts = stage(
            matches_df.groupBy("url", "fetched_at")
            .agg(F.max(precedence).alias("best"))
            .select("url", "fetched_at", *(f"best.{name}" for name in VERDICT_COLUMNS))
        )
    passthrough_cols = [
        name for name in captures.columns if name.lower() not in VERDICT_COLUMNS
    ]
    return packed_df.join(verdicts.join_side, ["url", "fetched_at"], "left").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.coalesce("blocked", F.lit(False)).alias("blocked"),
        *VERDICT_COLUMNS[1:],
    )


def _epoch_day(timestamp: Column | str) -> Column:
    return F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY)


def _covering_patterns(url_col: str, max_labels: int, max_segments: int) -> Column:
    """Generate all patterns matching the URL, up to the lists' maximum host and path depths."""

    def expand_host_suffixes(host: Column) -> Column:
        def join_last_labels(labels: Column, count: Column) -> Column:
            return F.array_join(F.slice(labels, -count, count), ".")

        labels = F.split(host, r"\.")
        counts = F.sequence(
            F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1)))
        )
        suffixes = F.transform(counts, lambda count: join_last_labels(labels, count))
        return F.when(host.rlike(r"^[0-9.]++$|^\["), F.array(host)).otherwise(suffixes)

    def expand_path_prefixes(host: Column, path: Column) -> Column:
        counts = F.sequence(F.lit(0), F.least(F.size(path), F.lit(max_segments)))
        return F.transform(
            counts, lambda count: F.concat_ws("/", host, F.slice(path, 1, count))
        )

    url = F.coalesce(url_col, F.lit(""))
    return let(
        _extract_path_segments(url),
        lambda path: F.flatten(
            F.transform(
                let(extract_host(url), expand_host_suffixes),
                lambda host: expand_path_prefixes(host, path),
            )
        ),
    )
