"""Set-similarity joins on trigram sets, avoiding an all-pairs comparison.

Two filters prune candidates with no false negatives. If a set must share ``t`` of its ``n``
trigrams, it shares one of its ``n - t + 1`` rarest, so only those are joined (the prefix filter).
A bitmap of each set then bounds the overlap with a few integer operations inside the join. For
speed, trigrams are joined and compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import probe_join
from shelfscout.sources.scratch import MeasuredFrame, measure

BITMAP_WORDS = 4


def build_overlap_probes(
    texts: DataFrame, trigrams: str, min_ratio: Fraction
) -> MeasuredFrame:
    """Build a probe per text and prefix ``trigram`` to find rows sharing ``min_ratio`` of the text.

    ``texts`` comes from :func:`shelfscout.operators.joins.sort_keys_by_frequency`. The sorted array
    named by ``trigrams`` is replaced by its length (``set_size``), the minimum overlap (``needed``)
    and the trigram's index (``place``). The ``pairs`` total counts candidates across all probes.
    """
    passthrough_columns = [
        name for name in texts.columns if name not in (trigrams, "_counts")
    ]
    probes = (
        _with_bitmap(texts, trigrams, "_wanted")
        .selectExpr(
            "*", f"posexplode({_prefix_sql('_codes', min_ratio)}) AS (place, key)"
        )
        .selectExpr(
            *passthrough_columns,
            *(f"_wanted{word}" for word in range(BITMAP_WORDS)),
            "key",
            "place",
            f"{trigrams}[place] AS trigram",
            "size(_codes) AS set_size",
            f"{_min_overlap_sql('_codes', min_ratio)} AS needed",
            "slice(_codes, 1, place) AS _rarer",
            "_counts[place] AS _holders",
        )
    )
    return measure_probes(probes)


def measure_probes(probes: DataFrame) -> MeasuredFrame:
    """Measure a subset of :func:`build_overlap_probes` output and compute its ``pairs`` total."""
    return measure(probes, pairs=F.expr("nvl(sum(_holders), 0)"))


def in_prefix(ratio: Fraction) -> Column:
    """Check whether a probe is still in its text's prefix at a stricter overlap ``ratio``."""
    return F.expr(
        f"(set_size - place) * {ratio.denominator}L >= set_size * {ratio.numerator}L"
    )


def raise_min_overlap(probes: DataFrame, min_overlap: Column) -> MeasuredFrame:
    """Raise the required overlap to at least ``min_overlap`` and shorten the prefixes to match."""
    updated_probes = probes.withColumn("needed", F.greatest("needed", min_overlap))
    return measure(updated_probes.filter("place <= set_size - needed"))


def overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's shared trigrams, for :func:`overlap_join` conditions."""
    missing_bits = (
        f"bit_count(_wanted{word} & ~_held{word})" for word in range(BITMAP_WORDS)
    )
    # Subtract from a double to avoid an overflow check per bitmap word in the join.
    return F.expr(" - ".join(["double(set_size)", *missing_bits]))


def with_signature(rows: DataFrame) -> DataFrame:
    """Precompute the hashes and bitmap of ``trigrams`` for reuse in :func:`overlap_join` calls."""
    return rows if "_codes" in rows.columns else _with_bitmap(rows, "trigrams", "_held")


def overlap_join(
    rows: DataFrame,
    probes: MeasuredFrame,
    condition: Column,
    min_ratio: Fraction | None = None,
) -> DataFrame:
    """Join rows with a ``trigrams`` set to the texts that may meet the minimum overlap.

    Each pair is emitted once, for its rarest shared trigram. ``condition`` is a cheap additional
    filter. If the rows' trigrams are sorted in the same order as the probes' and a text must
    contain ``min_ratio`` of them, the prefix filter is applied to the rows as well.
    """
    is_rarest = F.expr("place = 0 OR NOT arrays_overlap(_codes, _rarer)")
    join_keys = F.expr(_prefix_sql("_codes", min_ratio) if min_ratio else "_codes")
    pairs = probe_join(with_signature(rows), join_keys, probes)
    return pairs.filter(
        (overlap_upper_bound() >= F.col("needed")) & condition & is_rarest
    )


def _min_overlap_sql(trigrams: str, min_ratio: Fraction) -> str:
    return f"int(ceil(size({trigrams}) * {min_ratio.numerator}L / {min_ratio.denominator}))"


def _prefix_sql(trigrams: str, min_ratio: Fraction) -> str:
    return f"slice({trigrams}, 1, size({trigrams}) - {_min_overlap_sql(trigrams, min_ratio)} + 1)"


def _with_bitmap(rows: DataFrame, trigrams: str, name: str) -> DataFrame:
    """Add trigram hashes (``_codes``) and bitmap words (``{name}0``, ...) with a bit per hash."""

    def build_word_sql(index: int) -> str:
        bit = f"if(pmod(code >> 6, {BITMAP_WORDS}) = {index}, 1L << int(code & 63), 0)"
        return f"coalesce(aggregate(_codes, 0L, (bits, code) -> bits | {bit}), 0) AS {name}{index}"

    hashed = rows.selectExpr("*", f"transform({trigrams}, t -> xxhash64(t)) AS _codes")
    return hashed.selectExpr("*", *map(build_word_sql, range(BITMAP_WORDS)))
