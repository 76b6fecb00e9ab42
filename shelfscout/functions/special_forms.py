"""Extract and classify non-word tokens in product text, such as URLs, emails and versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscout.functions.text import find_all

_HOST = r"(?:[\p{L}\p{N}-]++\.(?=[\p{L}\p{N}]))++[a-z]{2,}+"
# Bare hostnames must end in one of these TLDs, to avoid false positives such as "tasty.really".
_TOP_LEVEL_DOMAINS = (
    "at|biz|ch|com|de|dk|edu|es|eu|example|fr|gov|info|io|net|nl|org|pl|se|shop|uk"
)
_SEGMENT = r"[\w-]++(?:\.\w++)*+"
_NOT_MID_WORD = r"(?<![\p{L}\p{N}_.+-])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NO_CLOSING_PUNCTUATION = r"(?<![.,;:!?)'])"

# Patterns are tried in this order at each position in the text.
SPECIAL_FORMS = {
    "tag": r"</?[A-Za-z][A-Za-z0-9]*+(?:\s[^<>]*+)?/?>",
    "entity": r"&(?:[A-Za-z]++|#[0-9]++|#[xX]\p{XDigit}++);",
    "url": rf'{_NOT_MID_WORD}(?i:[a-z]++://|www\.)[^\s<>"]+{_NO_CLOSING_PUNCTUATION}',
    "email": rf"{_NOT_MID_WORD}[\p{{L}}\p{{N}}_.+-]++@(?i:{_HOST})",
    "version": rf"{_NOT_MID_WORD}[vV]?[0-9]++(?:\.[0-9]++){{2,}}+{_WORD_END}",
    "host": rf"{_NOT_MID_WORD}{_HOST}(?<=\.(?:{_TOP_LEVEL_DOMAINS})){_WORD_END}",
    # Slashes also separate alternatives and units, so a path requires a root or a file extension.
    "path": (
        rf"(?<![\w.+/\\%)-])(?:(?:~|\.\.?|[A-Za-z]:)?(?:[/\\]{_SEGMENT})++"
        rf"|(?:{_SEGMENT}[/\\])++[\w-]++\.[a-z][a-z0-9]{{1,3}}{_WORD_END})"
    ),
    "signed_number": rf"{_NOT_MID_WORD}[+-][0-9]++(?:\.[0-9]++)?+{_WORD_END}",
    "mixed_compound": (
        rf"{_NOT_MID_WORD}(?=[\p{{L}}-]*+\p{{N}})(?=(?:[\p{{N}}-]|\.(?=[0-9]))*+\p{{L}})"
        r"[\p{L}\p{N}]++(?:(?:-|\.(?<=[0-9]\.)(?=[0-9]))[\p{L}\p{N}]++)*+"
    ),
}


def extract_special_forms(text: Column) -> Column:
    """Extract non-overlapping special forms from the text verbatim, from left to right."""
    return find_all(
        text, "(?U)" + "|".join(f"(?:{regex})" for regex in SPECIAL_FORMS.values())
    )


def classify_special_form(token: Column) -> Column:
    """Return the name of the first special form that matches the entire token."""
    cases = [
        F.when(token.rlike(rf"(?U)\A(?:{regex})\z"), name)
        for name, regex in SPECIAL_FORMS.items()
    ]
    return F.coalesce(*cases)
