"""Convert texts to sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shelfscout.llm.kernels.hashing import to_list_array, shingle_sets, split_batches


def with_shingles(df: DataFrame, spelling: bytes, shingle_size: int) -> DataFrame:
    """Replace binary ``text`` with ``shingles``, its distinct 64-bit shingle hashes, ascending."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in split_batches(batches):
            shingles = to_list_array(shingle_sets(texts, spelling, shingle_size))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    shingles_field = StructField("shingles", ArrayType(LongType()))
    return df.mapInArrow(
        shingle_batches, StructType([*df.drop("text").schema, shingles_field])
    )


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that pairs exactly at the threshold pass."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold lies above 0 and up to 1, not at {threshold}")
    return Fraction(threshold).limit_denominator(10_000)
