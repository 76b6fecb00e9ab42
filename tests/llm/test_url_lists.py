"""Tests for URL blocklists and allowlists. All lists and URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from shelfscout.llm.url_lists import (
    ACTIONS,
    ENTRIES_SCHEMA,
    judge_captures,
    validity_intervals,
)
from tests.llm.conftest import assert_same_rows, with_conflicting_columns

CAPTURES_SCHEMA = "url string, fetched_at timestamp"
HOSTS = ("a.example", "www.a.example", "x.www.a.example", "ba.example", "example")
PATHS = ("", "/p", "/p/q", "/pq")


def hour_to_timestamp(hour):
    return (
        None
        if hour is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )


def epoch_hours(column):
    return (F.unix_seconds(column) / 3600).cast("int")


def make_entries_df(spark, entries):
    return spark.createDataFrame(
        [(*e[:3], hour_to_timestamp(e[3]), hour_to_timestamp(e[4])) for e in entries],
        ENTRIES_SCHEMA,
    )


def expected_verdict(entries, host, path, hour):
    """Replay the change log up to `hour` and return the verdict of the most specific active match."""
    change_log = sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] is None, e[4] or 0)
    )
    latest = {}
    for entry in change_log:
        if entry[3] <= hour:
            latest[entry[:2]] = entry
    matches = [(0, 0, False, None, None)]
    for list_name, pattern, action, _, expiry in latest.values():
        domain = pattern.split("/")[0]
        path_matches = f"{path}/".startswith(f"{pattern.removeprefix(domain)}/")
        is_active = action != "remove" and (expiry is None or hour < expiry)
        if f".{host}".endswith(f".{domain}") and path_matches and is_active:
            matches.append(
                (len(domain), len(pattern), action == "block", list_name, pattern)
            )
    return max(matches)[2:]


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("l", "A.example", "block", 1, None),
        ("l", "A.example", "block", 1, None),
        ("l", "https://a.example/", "remove", 5, None),
        ("l", "*.a.example", "BLOCK", 30, 35),
        ("l", "a.example", "block", 60, None),
        ("l", "a.example", "allow", 200, None),
        ("l", "tie.example", "block", 1, None),
        ("l", "tie.example", "remove", 1, None),
        ("l", "stillborn.example", "block", 9, 3),
        ("l", "b.example", "frown", 1, None),
        ("l", "b.example", None, 1, None),
        ("l", "b.example", "block", None, None),
        ("l", None, "block", 1, None),
        ("l", "", "block", 1, None),
        (None, "b.example", "block", 1, None),
    ]
    intervals_df = validity_intervals(
        with_conflicting_columns(make_entries_df(spark, entries), ["day"])
    )
    expected = [
        ("block", 1, 5),
        ("block", 30, 35),
        ("block", 60, 200),
        ("allow", 200, None),
    ]
    assert_same_rows(
        intervals_df.select(
            "pattern", "action", epoch_hours("valid_from"), epoch_hours("valid_to")
        ),
        [("a.example", *interval) for interval in expected],
    )


def test_as_of_join_matches_log_replay_for_every_capture(spark):
    rng = random.Random(2)
    entries = [
        (
            rng.choice("lm"),
            rng.choice(HOSTS) + rng.choice(PATHS),
            rng.choice(ACTIONS),
            hour,
            expiry,
        )
        for hour in rng.choices(range(-48, 120, 6), k=300)
        for expiry in [rng.choice([None, hour + 6, hour + 30])]
    ]
    captures = [
        (h, p, hour) for h in HOSTS for p in PATHS for hour in range(-54, 160, 3)
    ]
    captures_df = spark.createDataFrame(
        [(f"http://{h}{p}", hour_to_timestamp(t)) for h, p, t in captures],
        CAPTURES_SCHEMA,
    )
    verdicts_df = judge_captures(captures_df, make_entries_df(spark, entries))
    assert_same_rows(
        verdicts_df.select(
            "url", epoch_hours("fetched_at"), "blocked", "list_name", "pattern"
        ),
        [
            (f"http://{h}{p}", t, *expected_verdict(entries, h, p, t))
            for h, p, t in captures
        ],
    )


def test_handles_edge_case_captures(spark):
    patterns = ("bad.example/p", "10.0.0.1", "0.2", "[::1]")
    entries_df = make_entries_df(
        spark, [("l", pattern, "block", 0, None) for pattern in patterns]
    )
    expected = [
        ("HTTPS://user:pw@WWW.Bad.Example.:8080//p/?x=1#top", 1, True),
        ("bad.example/p", 1, True),
        ("bad.example/p", 1, True),
        ("bad.example/P", 1, False),
        ("http://bad.example@good.example/p", 1, False),
        ("http://good.example/?to=http://bad.example/p", 1, False),
        ("http://" + "a." * 50_000 + "bad.example" + "/p" * 50_000, 1, True),
        ("http://10.0.0.1/x", 1, True),
        ("http://10.0.0.2/x", 1, False),
        ("http://[::1]:80/", 1, True),
        ("bad.example/p", None, False),
        ("", 1, False),
        (None, 1, False),
    ]
    captures_df = spark.createDataFrame(
        [(url, hour_to_timestamp(hour)) for url, hour, _ in expected], CAPTURES_SCHEMA
    )
    captures_df = with_conflicting_columns(
        captures_df, ["pattern", "blocked", "day", "row"]
    )
    verdicts_df = judge_captures(captures_df, entries_df).select(
        "url", epoch_hours("fetched_at"), "blocked", "day"
    )
    assert_same_rows(verdicts_df, [(*row, "clash") for row in expected])
    assert {
        row.blocked
        for row in judge_captures(captures_df, entries_df.limit(0)).collect()
    } == {False}
    assert judge_captures(captures_df.limit(0), entries_df).collect() == []
