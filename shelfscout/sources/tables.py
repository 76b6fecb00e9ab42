"""Read input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.sources.files import Location
from shelfscout.sources.schemas import SCHEMAS

# Below this many input bytes per core, a scan has too few row groups to use all cores.
BYTES_PER_CORE = 32 << 20
# Tables whose rows are expensive to process, mapped to a unique column to repartition by.
REPARTITION_KEYS = {
    "products": "id",
    "documents": "doc_id",
    "catalog_records": "record_no",
}


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema declared for ``table``.

    A small table listed in ``REPARTITION_KEYS`` is repartitioned across all cores, unless it
    already has at least one file per core.
    """
    location = Location(spark, path).require(table)
    df = spark.read.schema(SCHEMAS[table]).parquet(location.path)
    if (
        table not in REPARTITION_KEYS
        or len(df.inputFiles()) >= spark.sparkContext.defaultParallelism
    ):
        return df
    return spread(df, location.size(), REPARTITION_KEYS[table])


def spread(df: DataFrame, size_bytes: int, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame to one partition per core. Return a large one unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if size_bytes < parallelism * BYTES_PER_CORE
        else df
    )
