r"""Infix patterns with SQL wildcards: ``%`` matches any string, ``_`` one character, ``\`` escapes.

Spark's LIKE rejects a backslash before an ordinary character and backtracks heavily on patterns
with many wildcards. User input can contain both, so patterns are translated to regular expressions
that avoid these problems. The functions take column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscout.functions.text import find_all


def infix_pattern(text: str) -> Column:
    """Compile the pattern ``text || '%'`` into a struct for the ``fits_`` functions.

    ``literal`` is the longest wildcard-free segment, and ``regex`` is null for plain text. In the
    regex, each ``%`` opens an atomic group, since a segment's earliest match is always optimal.
    """
    segments = rf"regexp_extract_all({text}, r'(?s)(?:\\.|[^%_\\])++', 0)"
    length_key = (
        f"s -> struct(length({_unescape_sql('s')}), {_unescape_sql('s')} AS text)"
    )
    literal = f"nvl(array_max(transform({segments}, {length_key})).text, '')"
    tokens = rf"regexp_extract_all({text} || '%', r'(?s)\\.|%++|.', 0)"
    token_to_regex = rf"""
        s -> CASE WHEN startswith(s, '%') THEN ')(?>.*?'
                  WHEN s = '_' THEN '.'
                  ELSE regexp_replace({_unescape_sql("s")}, r'\p{{Punct}}', r'\\$0') END
    """
    regex = rf"if({text} RLIKE r'[%_\\]', array_join(transform({tokens}, {token_to_regex}), ''), NULL)"
    return F.expr(f"named_struct('literal', {literal}, 'regex', {regex})")


def literal_pattern(text: str) -> Column:
    """Build an :func:`infix_pattern` struct for text that is known to contain no wildcards."""
    return F.expr(f"named_struct('literal', {text}, 'regex', string(NULL))")


def fits_start(text: str, pattern: str) -> Column:
    """Check whether the pattern matches at the start of the text."""
    return _matches_pattern(text, pattern, f"startswith({text}, {pattern}.literal)", "")


def fits_inside(text: str, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text."""
    return _matches_pattern(
        text, pattern, f"contains({text}, {pattern}.literal)", ".*?"
    )


def fits_after_space(text: str, pattern: str) -> Column:
    """Check whether the pattern matches immediately after a space."""
    return _matches_pattern(
        text, pattern, f"contains({text}, ' ' || {pattern}.literal)", ".*? "
    )


def char_ngrams(text: Column | str, sizes: Sequence[int]) -> Column:
    """Return the distinct character n-grams of the given sizes, plus the empty string."""
    ngrams_by_size = [
        find_all(text, f"(?s)(?=(.{{{size}}})).", 1) for size in sizes if size
    ]
    return F.array_distinct(F.concat(F.array(F.lit("")), *ngrams_by_size))


def anchor_ngram(pattern: str, sizes: Sequence[int]) -> Column:
    """Return a longest n-gram (see :func:`char_ngrams`) that every matching text must contain."""
    usable_sizes = f"filter(array(0, {', '.join(map(str, sizes))}), n -> n <= length({pattern}.literal))"
    return F.expr(f"right({pattern}.literal, array_max({usable_sizes}))")


def _matches_pattern(
    text: str, pattern: str, literal_predicate: str, regex_prefix: str
) -> Column:
    regex = rf"concat(r'(?s)\A(?>{regex_prefix}', {pattern}.regex, r'\z)')"
    regex_predicate = f"contains({text}, {pattern}.literal) AND {text} RLIKE {regex}"
    return F.expr(
        f"if({pattern}.regex IS NULL, {literal_predicate}, {regex_predicate})"
    )


def _unescape_sql(text: str) -> str:
    return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"
