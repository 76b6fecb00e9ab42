"""Shards in a seeded random order, by a two-pass external shuffle in built-in functions.

Pass one scatters the records by a seeded hash into buckets that fit a task's memory. Pass two
applies a Fisher-Yates shuffle to each bucket. The buckets end to end are then a uniformly random
order of all records, which is cut into shards of equal row counts. The records move only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.llm.columns import iterate_doubling, let

BUCKET_BYTES = 32 << 20
# A shuffle cannot have millions of tasks. Beyond this many, a task takes several buckets in turn.
MAX_TASKS = 1 << 16
# What a record takes in its bucket besides its text.
_ROW_BYTES = 256


def write_shards(
    documents: DataFrame,
    folder: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` to a new folder, and return it as read back.

    Each shard is a subfolder ``shard=N``, whose files in the order of their numbers hold its rows
    by slot. A shard without rows has no subfolder.
    """
    placed = shuffle_into_shards(documents, shards, seed, bucket_bytes)
    placed.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(placed.schema).parquet(folder)


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every row with ``shard`` and ``slot``, which replace any columns of those names.

    Both count from 0 without gaps, and the shards' row counts are at most one apart. The order
    depends on the arguments, ``doc_id`` and ``text``, but not on how the input is partitioned.
    Equal texts scatter like any others. Null and empty texts are records too, repeated rows get a
    slot each, and rows without an id scatter by their text. An empty table gives no rows.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    total, unnamed, text_bytes = documents.agg(
        F.count("*"), F.count_if(F.isnull("doc_id")), F.sum(F.octet_length("text"))
    ).first()
    buckets = max(
        math.ceil(((text_bytes or 0) + total * _ROW_BYTES) / bucket_bytes), shards
    )
    # Where every row has an id, buckets can be counted without reading any text.
    stand_in = [F.when(F.isnull("doc_id"), F.col("text"))] if unnamed else []
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", *stand_in), F.lit(buckets)).cast(
        "int"
    )
    scattered = documents.select(bucket.alias("bucket"), F.struct("*").alias("row"))
    keys = ["task", "bucket"]
    in_bucket = Window.partitionBy(*keys).orderBy("row.doc_id", F.xxhash64("row.text"))
    numbered = _repartition_by_task(scattered, buckets).withColumn(
        "arrival", F.row_number().over(in_bucket) - 1
    )
    orders = _compute_bucket_permutations(scattered, buckets, seed)
    position = F.col("rows_before") + F.col("places")[F.col("arrival")]
    placed = numbered.join(orders.hint("merge"), keys).select(
        "row", position.alias("position")
    )
    kept = [name for name in documents.columns if name.lower() not in ("shard", "slot")]
    return placed.select(
        *(F.col("row")[name].alias(name) for name in kept),
        *_shard_and_slot(total, shards),
    )


def _repartition_by_task(rows: DataFrame, buckets: int) -> DataFrame:
    """Move each row to its ``task``. Tasks take runs of buckets, so their files stay in order."""
    tasks = min(buckets, MAX_TASKS)
    task = F.expr(f"int(bucket * {tasks}L div {buckets})")
    return rows.withColumn("task", task).repartitionById(tasks, "task")


def _compute_bucket_permutations(
    scattered: DataFrame, buckets: int, seed: int
) -> DataFrame:
    """One row per bucket: how many records lie before it, and where each of its own goes."""
    through = F.sum("count").over(Window.orderBy("bucket"))
    draws = F.transform(
        F.sequence(F.lit(0), F.col("count") - 1),
        lambda step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1).cast(
            "int"
        ),
    )
    sizes = (
        scattered.groupBy("bucket")
        .count()
        .withColumn("rows_before", through - F.col("count"))
    )
    return _repartition_by_task(sizes, buckets).select(
        "task", "bucket", "rows_before", let(draws, fisher_yates).alias("places")
    )


def fisher_yates(draws: Column) -> Column:
    """Where each item ends if, for i = 0, 1, 2..., place i is swapped with place ``draws[i]`` <= i.

    Lists cannot be changed in place, so the swaps are traced instead. Item i lands on its draw and
    stays until a later step draws that place. That step moves it to the step's own place, until
    that one is drawn in turn. Pointer doubling follows all such chains in n log n time.
    """

    def visit(place: Column, step: Column) -> Column:
        return F.struct(place.alias("place"), step.alias("step"))

    def departures(visits: Column) -> Column:
        """For each visit, the next step that draws its place, or the place itself if none does."""

        def departure(own: Column, i: Column) -> Column:
            following = F.get(visits, i + 1)
            moved_to = F.when(following["place"] == own["place"], following["step"])
            return F.struct(
                own["step"].alias("step"),
                own["place"].alias("place"),
                moved_to.alias("moved_to"),
            )

        return F.sort_array(F.transform(visits, departure))

    def final_places(moves: Column) -> Column:
        from_own = F.slice(moves, 1, size)
        from_drawn = F.slice(moves, size + 1, size)
        onward = F.transform(
            from_own, lambda move: F.coalesce(move["moved_to"], move["place"])
        )
        chains = iterate_doubling(
            onward, size, lambda ends, _: F.transform(ends, lambda end: ends[end])
        )
        return let(
            chains,
            lambda ends: F.transform(
                from_drawn,
                lambda move: F.coalesce(ends[move["moved_to"]], move["place"]),
            ),
        )

    size = F.size(draws)
    # Step -1 stands for whichever item is moved to a place before any step draws it.
    visits = F.transform(
        draws, lambda draw, i: F.array(visit(i, F.lit(-1)), visit(draw, i))
    )
    return let(let(F.sort_array(F.flatten(visits)), departures), final_places)


def _shard_and_slot(total: int, shards: int) -> tuple[Column, Column]:
    """Cut the positions into runs. The first shards take one row more, until none is left over."""
    rows, longer = divmod(total, shards)
    in_longer = f"position < {longer * (rows + 1)}L"
    shifted = f"if({in_longer}, position, position - {longer})"
    length = f"if({in_longer}, {rows + 1}L, {rows}L)"
    return (
        F.expr(f"int({shifted} div {length}) AS shard"),
        F.expr(f"{shifted} % {length} AS slot"),
    )
