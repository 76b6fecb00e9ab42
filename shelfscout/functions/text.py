"""Accent folding, whitespace normalization and tokenization as native Spark expressions."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for letters that have no canonical decomposition.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "þ": "th",
    "Þ": "TH",
    "ı": "i",
}
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
# Every accented form of an ASCII letter lies between the Latin-1 and Letterlike Symbols blocks.
ACCENTED_RANGE = range(0x00C0, 0x2150)

# Possessive quantifiers prevent backtracking, so matching stays linear in the text length.
ALPHANUMERIC_RUN = r"[\p{L}\p{N}]++"
WORD = rf"{ALPHANUMERIC_RUN}(?:\.(?<=[0-9]\.)(?=[0-9]){ALPHANUMERIC_RUN})*+"
COMPOUND = r"\p{L}++(?:-\p{L}++(?!\p{N}))++"


@cache
def _build_accent_map() -> dict[str, str]:
    accent_map = {
        letter: replacement
        for letter, replacement in ASCII_REPLACEMENTS.items()
        if len(replacement) == 1
    }
    for letter in map(chr, ACCENTED_RANGE):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and base in string.ascii_letters:
            accent_map[letter] = base
    return accent_map


def strip_accents(text: Column) -> Column:
    """Strip accents from Latin letters, preserving case, other scripts and nulls."""
    accent_map = _build_accent_map()
    stripped = F.translate(
        text, "".join(accent_map) + COMBINING_MARKS, "".join(accent_map.values())
    )
    for letter, replacement in ASCII_REPLACEMENTS.items():
        if len(replacement) > 1:
            stripped = F.replace(stripped, F.lit(letter), F.lit(replacement))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(stripped)


def fold_case_and_accents(text: Column) -> Column:
    """Normalize text for case- and accent-insensitive comparison."""
    return F.lower(strip_accents(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return ~null_to_empty(text).rlike(r"(?U)\S")


def normalize_text(text: Column) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def escape_html(text: Column) -> Column:
    """Escape the text for use between HTML tags."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def words(text: Column) -> Column:
    """Split text into lowercase, unaccented words, keeping hyphenated alphabetic words intact."""
    return find_all(fold_case_and_accents(null_to_empty(text)), f"{COMPOUND}|{WORD}")


def tokens_of(word: Column) -> Column:
    """Return the (token, kind) structs for one element of :func:`words`.

    A simple word yields one 'word' token. A hyphenated word yields a 'compound' and each 'part'.
    """

    def make_token(token: Column, kind: str) -> Column:
        return F.struct(token.alias("token"), F.lit(kind).alias("kind"))

    parts = F.transform(F.split(word, "-"), lambda part: make_token(part, "part"))
    compound = F.concat(F.array(make_token(word, "compound")), parts)
    return F.when(word.contains("-"), compound).otherwise(
        F.array(make_token(word, "word"))
    )


def tokens(text: Column) -> Column:
    """Tokenize text into an ordered array of (token, kind) structs."""
    return F.flatten(F.transform(words(text), tokens_of))
