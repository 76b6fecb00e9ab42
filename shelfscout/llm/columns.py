"""Column expressions that several operators share. All use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def utf8_bytes(text: Column | str) -> Column:
    """A text's bytes. Null has none."""
    return F.coalesce(text, F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if lambdas in the body use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iterate_doubling(
    start: Column, size: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``step(state, reach)`` for the reaches 1, 2, 4 and so on, up to ``size``."""
    powers = F.sequence(F.lit(0), F.length(F.bin(size)) - 1)
    return F.aggregate(
        powers, start, lambda state, power: step(state, F.pow(2, power).cast("int"))
    )


def running_totals(numbers: Column) -> Column:
    """The sums of a list's first 1, 2, 3... numbers. Appending one by one would be quadratic."""

    def add_earlier(sums: Column, reach: Column) -> Column:
        return F.transform(
            sums, lambda own, i: own + F.coalesce(F.get(sums, i - reach), F.lit(0))
        )

    return let(
        numbers, lambda bound: iterate_doubling(bound, F.size(bound), add_earlier)
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """The piece of text under each span (start, end), counted in code points from 0.

    The text is cut in a fixed-width encoding, as UTF-8 would be walked anew for every span.
    """

    def piece(wide: Column, span: Column) -> Column:
        own = F.substring(
            wide, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), own), "UTF-32")

    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(encoded, lambda wide: F.transform(spans, lambda span: piece(wide, span)))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) that looks random but depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
