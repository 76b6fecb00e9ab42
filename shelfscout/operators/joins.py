"""Skew-resistant equi-joins.

Adaptive query execution (AQE) splits partitions by input size. That works for lookups, where each
row has at most one match, but misses skew caused by join fan-out, so those joins are salted here.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout import tuning
from shelfscout.sources.scratch import (
    MeasuredFrame,
    materialize,
    measure,
    write_scratch,
)


def look_up(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per join key.

    The table is materialized first because AQE does not split a skewed join that reads directly
    from an aggregation.
    """
    return rows.join(materialize(lookup), list(on), how)


def fan_out_join(
    left: DataFrame,
    right: MeasuredFrame,
    on: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Run a many-to-many inner join, broadcasting ``right`` if it fits and salting otherwise.

    A salted join reads ``left`` twice, so it is materialized first with ``materialize_fn``.
    """
    if right.fits_broadcast:
        return left.join(right.join_side, list(on))
    return salted_join(materialize_fn(left), right.frame, on)


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner join that splits each hot key's larger side and replicates its smaller side.

    Both sides are read twice: once to count rows per key and once for the join.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    left_counts = left.groupBy(key_hash).agg(F.count("*").alias("left_rows"))
    right_counts = right.groupBy(key_hash).agg(F.count("*").alias("right_rows"))
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    num_salts = F.col("_parts")
    target_num_salts = F.ceil(left_rows / tuning.PAIRS_PER_TASK.of(left) * right_rows)
    hot_keys = measure(
        left_counts.join(right_counts, "_key_hash")
        .select(
            "_key_hash",
            F.least(target_num_salts, F.greatest(left_rows, right_rows)).alias(
                "_parts"
            ),
            (left_rows >= right_rows).alias("_divide_left"),
        )
        .filter(num_salts > 1)
    )

    def add_salt(side: DataFrame, should_split: Column) -> DataFrame:
        hashed_salt = F.array(F.pmod(F.xxhash64(*side.columns), num_salts))
        all_salts = F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0)))
        salt = F.explode(F.when(should_split, hashed_salt).otherwise(all_salts))
        flagged = side.select("*", key_hash).join(
            hot_keys.join_side, "_key_hash", "left"
        )
        return flagged.select(*side.columns, salt.alias("_salt")).hint("merge")

    salt_left = F.col("_divide_left")
    return (
        add_salt(left, salt_left)
        .join(add_salt(right, ~salt_left), [*on, "_salt"])
        .drop("_salt")
    )


def probe_join(
    rows: DataFrame,
    keys: Column,
    probes: MeasuredFrame,
    bulky: Sequence[str] = (),
    summary: Mapping[str, Column] | None = None,
    prefilter: Column | None = None,
) -> DataFrame:
    """Join each row to the probes whose ``key`` column is among the row's distinct ``keys``.

    If the probes can be broadcast, the rows are not shuffled. Otherwise the join is salted, and the
    large columns listed in ``bulky`` are joined back by ``id`` instead of being copied per key.
    Only pairs that pass ``prefilter`` are shuffled for that join. The prefilter may use ``summary``
    columns derived from the large ones, whose expressions can reference ``_place``, the key's index
    in ``keys``.
    """
    # With a plain explode, Spark would evaluate the keys again in a filter for empty arrays.
    keyed = rows.withColumn("_keys", keys).select(
        *rows.columns, F.posexplode_outer("_keys").alias("_place", "key")
    )
    if probes.fits_broadcast:
        return keyed.join(probes.join_side, "key").drop("key", "_place")
    summary = dict(summary or {})
    pairs = salted_join(
        keyed.withColumns(summary).drop("_place", *bulky), probes.frame, ["key"]
    )
    pairs = (pairs if prefilter is None else pairs.filter(prefilter)).drop(
        "key", *summary
    )
    return pairs.join(rows.select("id", *bulky).hint("merge"), "id") if bulky else pairs


def run_in_passes(
    rows: DataFrame,
    probes: MeasuredFrame,
    join_fn: Callable[[DataFrame, MeasuredFrame], DataFrame],
    by: str = "search_key",
    stored: bool = False,
) -> DataFrame:
    """Run ``join_fn``, a selective join of rows to probes, without shuffling candidate pairs.

    The pair count grows with the product of both sides, so probes too large to broadcast are split
    on the ``by`` column into chunks that fit, and the rows are scanned once per chunk. Only one
    chunk is in memory at a time, and only the output of ``join_fn`` is written to disk, not the
    candidate pairs. For multiple passes, the rows are materialized once unless already ``stored``.
    """
    chunks = probes.shares(by)
    if len(chunks) == 1:
        return join_fn(rows, chunks[0])
    rows = rows if stored else write_scratch(rows)
    return reduce(
        DataFrame.union, [write_scratch(join_fn(rows, chunk)) for chunk in chunks]
    )


def filter_candidate_pairs(
    pairs: DataFrame, condition: Column, **computed: Column
) -> DataFrame:
    """Filter joined pairs on an expensive condition and add the ``computed`` columns.

    Spark would push a plain filter down into the join. A lambda in the filter would then disable
    codegen for the join and copy every candidate row, and a UDF would run twice. A generator that
    yields zero or one row is not pushed down.
    """
    result = F.struct(
        F.lit(True).alias("_kept"), *(v.alias(k) for k, v in computed.items())
    )
    return pairs.select("*", F.inline(F.when(condition, F.array(result)))).drop("_kept")


def sort_keys_by_frequency(
    rows: DataFrame, id_columns: Sequence[str], keys: str, counts: DataFrame
) -> DataFrame:
    """Sort each row's ``keys`` array by ascending frequency, then lexicographically.

    ``counts`` is a stored or materialized (key, frequency) table; missing keys count as 0. The
    added ``_counts`` array holds the frequencies of the sorted keys. Rows with empty arrays are
    dropped.
    """
    other_columns = ", ".join(name for name in rows.columns if name != keys)
    return (
        rows.selectExpr("*", f"posexplode_outer({keys}) AS (_place, _key)")
        .filter("_key IS NOT NULL")
        .selectExpr(
            *id_columns,
            "_key",
            f"if(_place = 0, struct({other_columns}), NULL) AS _row",
        )
        .join(counts.toDF("_key", "_count"), "_key", "left")
        .groupBy(*id_columns)
        .agg(
            F.expr("first(_row, true) AS _row"),
            F.expr(
                "sort_array(collect_list((nvl(_count, 0) AS count, _key))) AS _sorted"
            ),
        )
        .selectExpr("_row.*", f"_sorted._key AS {keys}", "_sorted.count AS _counts")
    )
