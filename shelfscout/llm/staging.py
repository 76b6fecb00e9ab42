"""Stage intermediate results as Parquet tables in shared storage, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscout.sources.files import Location
from shelfscout.sources.scratch import MeasuredFrame, measure, scratch_root

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Workspace:
    """A shared directory for one operator's intermediate tables."""

    folder: Location

    def stage(self, frame: DataFrame, **aggregates: Column) -> MeasuredFrame:
        """Write ``frame`` as a table, computing its size and ``aggregates`` during the write."""
        return measure(frame, self._write, **aggregates)

    def _write(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder.path}/table-{uuid.uuid4().hex}"
        with _enable_shuffle_cleanup(frame.sparkSession):
            frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a temporary workspace that is deleted on exit."""
    with Location(spark, scratch_root(spark)).temporary_child() as folder:
        yield Workspace(folder)


def stage(frame: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Stage a table that backs a returned DataFrame and must therefore outlive any workspace."""
    spark = frame.sparkSession
    return Workspace(Location(spark, scratch_root(spark))).stage(frame, **aggregates)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, rather than at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
