"""Row numbering and top-k without moving an entire table or group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout import tuning
from shelfscout.operators.joins import look_up
from shelfscout.sources.scratch import materialize, write_scratch

# Factor by which the scanned fraction of a table grows with each slice.
SLICE_GROWTH = 12
# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    column: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers from 1, using a range sort and per-partition offsets.

    The sorted rows are materialized with ``materialize_fn``.
    """
    ordered = materialize_fn(
        rows.orderBy(*order).withColumn(column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(column, _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        partition_id
    ]
    return ordered.withColumn(column, offset + F.col(column) % (1 << _ROW_BITS))


def top_k(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    limit: Column | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in a new ``pos`` column.

    ``limit`` sets a lower limit per group. For a small constant k, Spark keeps only k rows per
    group in each task before the shuffle. Groups with larger limits use a range sort.
    """
    limit = F.lit(k) if limit is None else limit
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        return _top_by_window(rows, group, order, k, limit)
    windowed = _top_by_window(
        rows.filter(limit <= threshold), group, order, threshold, limit
    )
    return windowed.unionByName(
        _top_by_sort(rows.filter(limit > threshold), group, order, limit)
    )


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, group, order, 1).drop("pos")


def collect_ordered(value: Column | str) -> Column:
    """Aggregate the values of a :func:`top_k` group into an array ordered by ``pos``."""
    return F.sort_array(
        F.collect_list(F.named_struct(F.lit("pos"), "pos", F.lit("v"), value))
    )["v"]


def growing_slices(
    rows: DataFrame, by: str, pairs: int, stored: bool = False
) -> list[DataFrame]:
    """Split rows by a hash of ``by`` into progressively larger slices for a top-k search.

    ``pairs`` is the number of candidate pairs without slicing; small jobs get a single slice. Hits
    in each slice set a threshold that prunes most candidates in the next. Rows are computed only
    once, and are read in place if already ``stored``. Only the earlier slices are written to
    partition directories, because the last holds most of the rows and sorting it would spill.
    """
    bounds = [1.0]
    while pairs * bounds[0] > tuning.MAX_UNSLICED_PAIRS.of(rows):
        bounds.insert(0, bounds[0] / SLICE_GROWTH)
    if len(bounds) == 1:
        return [rows]
    hash_fraction = f"pmod(xxhash64({by}), 1L << 32) / (1L << 32)"
    slice_sql = " + ".join(f"int({hash_fraction} >= {bound}D)" for bound in bounds)
    sliced = rows.withColumn("slice", F.expr(slice_sql))
    last = len(bounds) - 1
    sliced = sliced if stored else write_scratch(sliced)
    earlier = (
        write_scratch(sliced.filter(f"slice < {last}"), "slice") if last > 1 else sliced
    )
    tables = [*[earlier] * last, sliced]
    return [
        table.filter(f"slice = {index}").drop("slice")
        for index, table in enumerate(tables)
    ]


def _top_by_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    limit: Column,
) -> DataFrame:
    numbered = rows.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return numbered.filter((F.col("pos") <= k) & (F.col("pos") <= limit))


def _top_by_sort(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: Column
) -> DataFrame:
    numbered = with_row_number(materialize(rows), [*group, *order], "_ordinal")
    group_offsets = numbered.groupBy(*group).agg(F.min("_ordinal").alias("_first"))
    pos = F.col("_ordinal") - F.col("_first") + 1
    top_rows = look_up(numbered, group_offsets, group, "inner").filter(pos <= limit)
    return top_rows.select(*rows.columns, pos.cast("int").alias("pos"))
