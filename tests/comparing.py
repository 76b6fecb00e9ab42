"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout

from tests.brute_force import text as T


def records(df):
    """Collect the rows as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Expected rows are tuples in column order, or dicts with at least the DataFrame's columns.
    """
    columns = df.columns
    actual_counts = Counter(_normalize_value(row.values()) for row in records(df))
    expected_counts = Counter(
        _normalize_value(
            [row[name] for name in columns] if isinstance(row, dict) else row
        )
        for row in expected
    )
    unexpected, missing = (
        sorted(rows, key=repr)[:5]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (unexpected, missing) == ([], [])


def assert_best_excerpt(snippet, description, query_lexemes, analyzer):
    """Assert that the snippet is a best-matching window of the description.

    Return the number of distinct query lexemes it covers.
    """
    spans = T.word_spans(description or "")
    if not spans:
        assert snippet == (None if description is None else "")
        return 0
    word_matches = [
        query_lexemes & lexemes for lexemes in analyzer.carried(description)
    ]
    max_coverage = max(
        len(set().union(*word_matches[i : i + 16])) for i in range(len(spans))
    )

    def highlight(first, count):
        parts, offset = [], spans[first][0]
        for (start, end), lexemes in zip(
            spans[first : first + count], word_matches[first:]
        ):
            word = description[start:end]
            parts += [
                description[offset:start],
                f"<mark>{word}</mark>" if lexemes else word,
            ]
            offset = end
        return "".join(parts)

    if not max_coverage:
        assert snippet == highlight(0, 6)
        return 0
    count = len(T.word_spans(re.sub("</?mark>", "", snippet)))
    assert min(6, len(spans)) <= count <= 16
    starts = range(len(spans) - count + 1)
    best_starts = (
        i
        for i in starts
        if len(set().union(*word_matches[i : i + count])) == max_coverage
    )
    assert snippet in (highlight(first, count) for first in best_starts)
    return max_coverage


def positive_query_lexemes(analyzer, q):
    clauses = (clause for group in analyzer.parse(q) for clause in group)
    return {
        lexeme for negated, phrase in clauses if not negated for lexeme, _ in phrase
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Iterable) and not isinstance(value, str):
        return tuple(map(_normalize_value, value))
    return value
