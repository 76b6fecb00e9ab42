"""File layouts that support key lookups without a full table scan.

Every layout splits the rows of a hot key across several tasks. A key set is pushed down to the
file scan as a predicate of bounded size; the fewer the keys, the more data it prunes.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.sources.scratch import MeasuredFrame, measure

KEY_FOLDER = "key_checksum"
ID_BUCKET = "id_bucket"
ID_BUCKETS = 1024
LAYOUT_COLUMNS = (KEY_FOLDER, ID_BUCKET)
# Sized so that a segment's names fit in a Parquet dictionary and its entries sort in memory.
SEGMENT_BYTES = 3 << 20

_ID_BUCKET_SQL = f"int(pmod(xxhash64(id), {ID_BUCKETS}))"
# Arrow batches per aggregation, and a cap on array length that keeps range partitions balanced.
_GATHERED_BATCHES, _LONGEST_LIST = 50, 64
_SMALL_KEY_SET_SIZE = 500


def measure_ids(df: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Materialize and measure ``df``, collecting its id buckets for :func:`id_bucket_filter`."""
    return measure(df, buckets=F.expr(f"collect_set({_ID_BUCKET_SQL})"), **aggregates)


def id_bucket_filter(measured: MeasuredFrame) -> Column:
    """Build a predicate that prunes a table to the id buckets present in ``measured``."""
    buckets = sorted(measured.totals["buckets"]) or [-1]
    if buckets[-1] - buckets[0] < len(buckets):
        return F.col(ID_BUCKET).between(buckets[0], buckets[-1])
    return F.expr(f"{ID_BUCKET} IN ({', '.join(map(str, buckets))})")


def with_id_bucket(df: DataFrame) -> DataFrame:
    """Add a column with the hash bucket of each row's ``id``."""
    return df.withColumn(ID_BUCKET, F.expr(_ID_BUCKET_SQL))


def repartition_by_id_bucket(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Range-partition for writing, so that each file holds one sorted range of id buckets."""
    partitioned_df = with_id_bucket(df).repartitionByRange(
        *partition_cols, ID_BUCKET, "id"
    )
    return partitioned_df.sortWithinPartitions(*partition_cols, ID_BUCKET)


@dataclass(frozen=True)
class SortedByKey:
    """A layout with one sorted key range per file, for data skipping via Parquet statistics."""

    key: str
    split_by: str
    folders: ClassVar[tuple[str, ...]] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort for writing. Reads ``df`` twice, first to sample range bounds.

        Rows that differ only in ``split_by`` are shuffled and sorted as one row with an array.
        """
        sort_cols = (self.key, "_first")
        grouped_df = _collect_within_partitions(df, self.split_by).withColumn(
            "_first", F.col(self.split_by)[0]
        )
        sorted_df = grouped_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return sorted_df.withColumn(self.split_by, F.explode(self.split_by)).select(
            *df.columns
        )

    def selects(self, keys: Collection[str]) -> Column:
        """Build a pushdown predicate for the given keys."""
        return F.col(self.key).isin(*keys)

    def summarize(self, keys_df: DataFrame) -> tuple[MeasuredFrame, Column]:
        """Return the measured keys and a pushdown predicate with one key range per first letter.

        A large key set gets a single range, as its gaps do not justify the extra per-row checks.
        """
        initial_expr = f"least(greatest(left({self.key}, 1), '`'), '{{')"
        range_exprs = (
            f"array(min({key_expr}), max({key_expr}))"
            for initial in f"`{string.ascii_lowercase}{{"
            for key_expr in [f"if({initial_expr} = '{initial}', hex({self.key}), NULL)"]
        )
        measured_keys = measure(
            keys_df, ranges=F.expr(f"array({', '.join(range_exprs)})")
        )
        key_ranges = [
            (low, high)
            for low, high in measured_keys.totals["ranges"]
            if low is not None
        ]
        if measured_keys.rows > _SMALL_KEY_SET_SIZE:
            key_ranges = [(key_ranges[0][0], key_ranges[-1][1])]
        predicates = [
            f"{self.key} >= string(X'{low}') AND {self.key} <= string(X'{high}')"
            for low, high in key_ranges
        ]
        return measured_keys, F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class SortedSegments(SortedByKey):
    """A layout where each file holds all entries for some ``split_by`` values, sorted by key.

    Parquet page statistics limit a read to the few pages per file that hold the requested keys.
    This suits long values with many keys: their entries are not shuffled, and each value is stored
    once rather than once per key.
    """

    def arrange(self, df: DataFrame) -> DataFrame:
        """Sort each partition by key. Expects partitions from :func:`repartition_into_segments`."""
        return df.sortWithinPartitions(self.key)


def repartition_into_segments(measured: MeasuredFrame, partition_col: str) -> DataFrame:
    """Hash-partition into one segment per core, or more if they would exceed ``SEGMENT_BYTES``."""
    parallelism = measured.frame.sparkSession.sparkContext.defaultParallelism
    return measured.frame.repartition(
        max(parallelism, math.ceil(measured.size / SEGMENT_BYTES)), partition_col
    )


@dataclass(frozen=True)
class FolderPerKey:
    """A layout partitioned by the key's checksum, with the key kept as a data column.

    This makes folder names safe for any key, including keys that are empty, very long or differ
    only in case. Within a partition, rows are clustered by id bucket.
    """

    key: str
    folders: ClassVar[tuple[str, ...]] = (KEY_FOLDER,)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the layout columns and repartition for writing."""
        return repartition_by_id_bucket(self.with_folder(df), KEY_FOLDER)

    def with_folder(self, df: DataFrame) -> DataFrame:
        """Add the partition column, the CRC32 checksum of each row's key."""
        return df.withColumn(KEY_FOLDER, F.crc32(F.col(self.key).cast("binary")))

    def selects(self, keys: Collection[str]) -> Column:
        """Build a predicate for the given keys that enables partition pruning."""
        checksums = (zlib.crc32(key.encode()) for key in keys)
        return F.col(KEY_FOLDER).isin(*checksums) & F.col(self.key).isin(*keys)


def _collect_within_partitions(df: DataFrame, value_col: str) -> DataFrame:
    """Collect ``value_col`` into bounded arrays per partition, grouping by all other columns."""
    group_cols = [name for name in df.columns if name != value_col]

    def to_group_key(values: pa.ChunkedArray) -> pa.ChunkedArray:
        """Encode numeric lists as strings, because Arrow cannot group by list columns."""
        if not pa.types.is_list(values.type):
            return values
        return pc.binary_join(values.cast(pa.list_(pa.string())), ",")

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _GATHERED_BATCHES)):
            row_indices = pc.indices_nonzero(pa.repeat(True, len(table)))
            keys = {name: to_group_key(table[name]) for name in group_cols}
            groups = pa.table(
                keys | {"own": table[value_col], "row": row_indices}
            ).group_by(group_cols, False)
            aggregated = groups.aggregate([("own", "list"), ("row", "min")])
            first_rows = table.select(group_cols).take(aggregated["row_min"])
            yield from first_rows.append_column(
                value_col, aggregated["own_list"]
            ).to_batches()

    schema = df.select(*group_cols, F.array(value_col).alias(value_col)).schema
    slice_starts_expr = (
        f"explode(sequence(1, size({value_col}), {_LONGEST_LIST})) AS _start"
    )
    return (
        df.mapInArrow(aggregate_batches, schema)
        .selectExpr("*", slice_starts_expr)
        .selectExpr(
            *group_cols, f"slice({value_col}, _start, {_LONGEST_LIST}) AS {value_col}"
        )
    )
