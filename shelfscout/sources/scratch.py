"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfscout import tuning
from shelfscout.sources.files import Location
from shelfscout.sources.tables import spread

SCRATCH_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.shelfscout.outputDir"

# Hash-partitioned chunks vary in size, so target this fraction of the broadcast threshold.
_FILL_FACTOR = 0.9


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root, which must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique query output path under the output root, or the scratch root if unset."""
    root = spark.conf.get(OUTPUT_SETTING, None) or scratch_root(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint and truncate its lineage."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(frame.sparkSession))
    return frame.checkpoint()


def write_scratch(frame: DataFrame, *folders: str) -> DataFrame:
    """Materialize the DataFrame as a Parquet table, partitioned by the columns in ``folders``.

    Unlike :func:`materialize`, this resets size estimates. Iterative jobs need that because a
    checkpoint inherits its plan's estimate, which each join would square. Large DataFrames also
    benefit, as checkpoints are not compressed.
    """
    folder = scratch_folder(frame.sparkSession, "table")
    frame.write.parquet(folder, partitionBy=list(folders) or None, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def temporary_table(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of the DataFrame in the given session, deleted on exit."""
    with Location(spark, scratch_root(spark)).temporary_child() as folder:
        frame.write.parquet(folder.path)
        yield spark.read.schema(frame.schema).parquet(folder.path)


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count, uncompressed size and any extra aggregates."""

    frame: DataFrame
    rows: int
    size: int
    totals: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast threshold."""
        return self.size <= tuning.BROADCAST_BYTES.of(self.frame)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small enough, sort-merge otherwise."""
        return (
            F.broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )

    def spread(self, *partition_cols: str) -> DataFrame:
        """Repartition a small DataFrame across all cores for compute-heavy processing."""
        return spread(self.frame, self.size, *partition_cols)

    def shares(self, key_col: str, seed: int = 0) -> list[MeasuredFrame]:
        """Split the rows by a hash of ``key_col`` into chunks small enough to broadcast.

        An oversized chunk is split recursively, unless all its rows have the same key. The
        DataFrame is not split if it is within the threshold or broadcasting is disabled.
        """
        threshold = tuning.BROADCAST_BYTES.of(self.frame)
        if self.fits_broadcast or threshold <= 0:
            return [self]
        key_hash = F.xxhash64(F.lit(seed), key_col)
        chunk_expr = F.pmod(
            key_hash, F.lit(math.ceil(self.size / (threshold * _FILL_FACTOR)))
        )
        chunk_stats = self.frame.groupBy(chunk_expr).agg(
            F.count("*"),
            F.sum(_estimate_row_bytes(self.frame.schema)),
            F.min(key_hash) < F.max(key_hash),
        )
        chunks = []
        for chunk_id, row_count, size_bytes, splittable in sorted(
            chunk_stats.collect()
        ):
            chunk = MeasuredFrame(
                self.frame.filter(chunk_expr == chunk_id), row_count, size_bytes, {}
            )
            chunks += chunk.shares(key_col, seed + 1) if splittable else [chunk]
        return chunks or [self]


def measure(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: Column,
) -> MeasuredFrame:
    """Materialize with ``keep``, observing row count, size and ``aggregates`` in the same pass."""
    observation = Observation()
    aggregates = {
        "rows": F.count("*"),
        "size": F.sum(_estimate_row_bytes(frame.schema)),
        **aggregates,
    }
    frame = keep(
        frame.observe(observation, *(v.alias(k) for k, v in aggregates.items()))
    )
    metrics = observation.get
    return MeasuredFrame(frame, metrics["rows"], metrics["size"] or 0, metrics)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    size_exprs = [f"{16 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"`{field.name.replace('`', '``')}`"
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and (
            width := _fixed_bytes(data_type.elementType)
        ):
            size_exprs.append(f"coalesce({width}L * array_size({name}), 0)")
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(3L * octet_length(to_json({name})), 0)")
    return F.expr(" + ".join(size_exprs))


def _fixed_bytes(data_type: DataType) -> int:
    """Return the size in bytes of an array element of this type, or 0 if it is variable-width."""
    if isinstance(data_type, StructType):
        widths = [_fixed_bytes(field.dataType) for field in data_type]
        return 16 + sum(widths) if all(widths) else 0
    return (
        0 if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)) else 8
    )


@cache
def _local_root() -> str:
    folder = tempfile.mkdtemp(prefix="shelfscout-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
