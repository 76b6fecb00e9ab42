"""Find and mask personal data with built-in functions only, and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
nearby raise or lower their score. The patterns take linear time and constant stack on any text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.columns import extract_spans, let, running_totals

# How many characters before and after a span are searched for context words, and what they weigh.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term(digit.cast("int"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def passes_luhn(match: Column) -> Column:
    """The checksum of payment cards: every second digit from the right counts doubled."""

    def term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(F.reverse(_extract_digits(match)), term) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """The checksum of international account numbers, in which letters count from 10 to 35."""

    def append(rest: Column, symbol: Column) -> Column:
        value = F.conv(symbol, 36, 10).cast("int")
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), append)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def passes_routing_checksum(match: Column) -> Column:
    """The checksum of US bank routing numbers, with the weights 3, 7 and 1 in turn."""
    return (
        _digit_sum(match, lambda digit, place: digit * F.lit([3, 7, 1])[place % 3]) % 10
        == 0
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``clue`` is a cheap pattern without which a text cannot match. ``supports`` and ``doubts`` are
    context words. A ``base`` kind is reported whenever it is valid, whatever its score.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    valid: Callable[[Column], Column] | None = None
    supports: Sequence[str] = ()
    doubts: Sequence[str] = ()
    base: bool = False


_DIGIT = "[0-9]"
_PHONE_WORDS = ("phone", "telephone", "tel", "call", "mobile", "fax")
_PRODUCT_ORDER_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")
# The countries whose account numbers end with a full group of four, by the length of the number.
# Only that length tells such a number from a word in capitals or a figure that follows it.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_GROUP = "(?: [A-Z0-9]{4})"
_IBAN_BODIES = (
    "[A-Z0-9]{11,30}",
    *(
        f"(?<=(?:{codes})..){_IBAN_GROUP}{{{n // 4 - 1}}}"
        for n, codes in _IBAN_COUNTRIES.items()
    ),
    _IBAN_GROUP + "{2,7}(?: [A-Z0-9]{1,3})?",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.7,
        supports=("email", "mail", "contact", "write"),
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGIT,
        0.6,
        _has_valid_octets,
        supports=("ip", "address", "host", "server", "client"),
        doubts=("version", "release", "section"),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        _DIGIT,
        0.7,
        passes_luhn,
        supports=("card", "credit", "debit", "visa", "mastercard", "amex"),
        doubts=_PRODUCT_ORDER_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        0.6,
        _has_phone_length,
        supports=_PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join(_IBAN_BODIES)})\b",
        _DIGIT,
        0.8,
        passes_mod97,
        supports=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        _DIGIT,
        0.3,
        passes_routing_checksum,
        supports=("routing", "aba", "bank"),
        doubts=_PRODUCT_ORDER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGIT,
        0.5,
        _is_issuable_ssn,
        supports=("ssn", "social security", "taxpayer"),
        doubts=_PRODUCT_ORDER_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        _DIGIT,
        0.4,
        supports=_PHONE_WORDS,
        doubts=_PRODUCT_ORDER_WORDS,
    ),
    Recognizer(
        "access_key", r"\bA[KS]IA[A-Z0-9]{16}\b", "AKIA|ASIA", 0.7, supports=("key",)
    ),
    Recognizer(
        "secret",
        r"""(?i)(?:password|passwd|secret|token|api_?key) ?[=:] ?["']?"""
        r"""(?=[^\s"']{0,64}[0-9])[^\s"']{8,}+["']?""",
        "[=:]",
        0.6,
        doubts=("example", "placeholder"),
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Every row with ``spans`` and ``masked_text``, which replace any columns of those names.

    A span is (start, rank, end, kind, score), in code points from 0 with the end exclusive, where
    ``rank`` is its recognizer's place in the list. Spans are ordered by start, then rank. Those of
    one kind are the leftmost matches that don't overlap, less the invalid ones; those of different
    kinds may overlap. Only ``text`` is read, always whole, and each row stands alone, repeated or
    not. Null and empty texts have no spans and stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    by_clue: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_clue.setdefault(recognizer.clue, []).append(
            _detect_spans(text, recognizer, rank, min_score)
        )
    found = [
        F.when(text.rlike(clue), _concat_arrays(lists))
        for clue, lists in by_clue.items()
    ]
    # A generator's output is computed once, however often later steps refer to it.
    spanned = documents.withColumn(
        "spans", F.explode(F.array(F.sort_array(_concat_arrays(found))))
    )
    return spanned.withColumn("masked_text", _mask_spans(F.col("text"), F.col("spans")))


def _concat_arrays(lists: Sequence[Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*lists)))


def _detect_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """One recognizer's spans, or null. Positions follow from the lengths of matches and gaps."""

    def span(match: Column, end: Column, before: Column, after: Column) -> Column:
        near = F.concat_ws(" ", before, after)
        evidence = _contains_any_word(near, recognizer.supports) - _contains_any_word(
            near, recognizer.doubts
        )
        score = F.least(
            F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 2), F.lit(1.0)
        )
        found = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            score.alias("score"),
        )
        return F.when(recognizer.valid(match), found) if recognizer.valid else found

    def scored(matches: Column, ends: Column) -> Column:
        def with_context(near: Column) -> Column:
            return F.transform(
                ends, lambda end, i: span(matches[i], end, near[2 * i], near[2 * i + 1])
            )

        return let(
            extract_spans(text, F.flatten(F.zip_with(matches, ends, _context_windows))),
            with_context,
        )

    def located(matches: Column, gaps: Column) -> Column:
        steps = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        proposed = let(running_totals(steps), lambda ends: scored(matches, ends))
        if recognizer.base:
            return F.filter(proposed, lambda found: found.isNotNull())
        return F.filter(proposed, lambda found: found["score"] >= min_score)

    def with_gaps(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: located(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), with_gaps)


def _context_windows(match: Column, end: Column) -> Column:
    """The context (start, end) before and after a match, which may reach over other matches."""
    start = end - F.length(match)
    sides = (
        (F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start),
        (end, end + CONTEXT_AFTER),
    )
    return F.array(
        *(F.struct(first.alias("start"), last.alias("end")) for first, last in sides)
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(0)
    return text.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b").cast("int")


def _mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[kind]`` for each span. Overlapping spans become one, named for the first."""

    def border(at: Column, change: int, span: Column) -> Column:
        return F.struct(
            at.alias("at"),
            F.lit(change).alias("change"),
            span["rank"].alias("rank"),
            span["kind"].alias("kind"),
        )

    def outermost(borders: Column) -> Column:
        """The borders at which the number of open spans leaves 0 or returns to it."""
        depths = running_totals(borders["change"])
        marked = F.zip_with(
            borders, depths, lambda b, n: F.when(2 * n - b["change"] == 1, b)
        )
        return F.filter(marked, lambda b: b.isNotNull())

    def rewritten(outer: Column) -> Column:
        def gap(number: Column) -> Column:
            start = F.coalesce(F.get(outer, 2 * number - 1)["at"], F.lit(0))
            end = F.coalesce(F.get(outer, 2 * number)["at"], F.length(text))
            return F.struct(start.alias("start"), end.alias("end"))

        def labelled(piece: Column, number: Column) -> Column:
            label = F.concat(F.lit("["), F.get(outer, 2 * number)["kind"], F.lit("]"))
            return F.concat_ws("", piece, label)

        gaps = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(outer), 1)), gap)
        return F.array_join(F.transform(extract_spans(text, gaps), labelled), "")

    both = F.transform(
        spans, lambda s: F.array(border(s["start"], 1, s), border(s["end"], -1, s))
    )
    masked = let(let(F.sort_array(F.flatten(both)), outermost), rewritten)
    return F.when(F.size(spans) > 0, masked).otherwise(text)
